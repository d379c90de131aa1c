"""Delivering product keys to a message queue or table, and going on where a delivery broke off."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MESSAGE = "topic string, key string, value string"


def messages(outbox: DataFrame) -> DataFrame:
    """One message per outbox row: its topic, no key, and the bare product id."""
    return outbox.select("topic", F.lit(None).cast("string").alias("key"), "value")


def _append(df: DataFrame, fmt: str, options: dict[str, str]) -> None:
    df.write.format(fmt).mode("append").options(**options).save()


def deliver(outbox: DataFrame, record: str, retries: int, fmt: str | None = None, parts: int = 16,
            **options: str) -> None:
    """Send every message of ``outbox`` that the table at ``record`` doesn't hold yet.

    ``fmt`` and ``options`` name the output, such as ``kafka`` with
    ``kafka.bootstrap.servers``; sent messages are then recorded. Without
    ``fmt`` the record is itself the output and holds every message once. A
    queue may get a message again when a delivery breaks off between sending
    and recording, but never misses one; it is served in ``parts``, so that
    a new start repeats one of them at most. Failed writes are tried again,
    ``retries`` times in all; then the error is raised.
    """
    spark = outbox.sparkSession
    spark.createDataFrame([], MESSAGE).write.mode("append").parquet(record)
    table = {"path": record}
    for part in range(parts if fmt else 1):
        waiting = messages(outbox)
        if fmt:
            waiting = waiting.where(F.pmod(F.xxhash64("value"), F.lit(parts)) == part)
        while True:
            rest = waiting.join(delivered(spark, record).select("value"), "value", "left_anti").select("topic", "key", "value")
            try:
                if fmt and not rest.isEmpty():
                    _append(rest, fmt, options)
                _append(rest, "parquet", table)
                break
            except (PySparkException, Py4JJavaError):
                if retries <= 0:
                    raise
                retries -= 1


def delivered(spark: SparkSession, record: str) -> DataFrame:
    """The messages sent so far."""
    return spark.read.schema(MESSAGE).parquet(record)
