"""Product images that still have to be cut free of their background."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.urls import host, resolve, strip_fragment


def cutout_list(stored: DataFrame) -> DataFrame:
    """``image_url, ids``: each image of a product without a background-free one, and all such products that have it.

    Image links are resolved against the product's page; what isn't an http
    or https URL then is left out. An image that products share is listed once.
    """
    images = F.col("data.images")
    waiting = stored.where(F.coalesce(images["noBackgroundImageUrl"], F.lit("")) == "").select(
        "id", F.col("metaInformation.url").alias("page"), F.explode(F.array_distinct(images["stockImageUrls"])).alias("href"))
    linked = waiting.where((F.col("href") != "") & ~F.col("href").startswith("#"))
    resolved = linked.select("id", strip_fragment(resolve(F.col("page"), F.col("href"))).alias("image_url"))
    return resolved.where(host(F.col("image_url")) != "").groupBy("image_url").agg(F.sort_array(F.collect_set("id")).alias("ids"))
