"""Rewriting runs in the store, outbox and ledger (made-up products)."""

import json

import pytest

from vitrine.schemas import PRODUCT
from vitrine.session import require_shared
from vitrine.sinks.merge import upsert_into_store


def products(spark, *rows):
    return spark.createDataFrame([
        (key, (None, None, None, shop, None, f"https://{shop}.example/{key}", None), None, run, shop)
        for key, run, shop in rows], PRODUCT)


def test_a_cluster_needs_a_shared_folder():
    require_shared("local[4]", "file:/tmp/warehouse")
    require_shared("spark://host:7077", "hdfs://name/warehouse")
    for master in ("spark://host:7077", "local-cluster[2,1,1024]", "yarn"):
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            require_shared(master, "file:/tmp/warehouse")
