"""Broadcasting a join side only behind a check of its size.

The crawl joins its large tables (fetches, links, containers) to small
dimension tables: locales and shops from one settings document, the
currency-token list and the run table. Those joins are keyed by shop, host,
token or run, which have only a handful of values, so a shuffle join would
send every row of one shop or run to one task. Broadcasting the small side
avoids that shuffle altogether - but only where its size has been checked,
since nothing promises that a dimension stays small.

Where the chosen rows of a large table are too many to broadcast, a bitmap of
their hashed keys is not: :func:`sifted` drops most other rows where they are
read, before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is broadcast. These tables are a few
# short string columns wide, so this bounds the broadcast to a few MB.
DIMENSION_ROWS = 100_000


def fits(df: DataFrame, max_rows: int = DIMENSION_ROWS) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows; reads at most ``max_rows + 1``."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded(df: DataFrame, max_rows: int = DIMENSION_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it fits, else unchanged.

    Above the limit the join is left to the planner: a sort-merge join whose
    skewed partitions adaptive execution splits at run time.
    """
    return F.broadcast(df) if fits(df, max_rows) else df


def spread(df: DataFrame, key: str) -> DataFrame:
    """``df`` dealt out by ``key`` over enough tasks to keep every core busy until the end.

    Adaptive execution joins small partitions by their bytes until there is
    about one for each core. Parsing pages takes far longer than reading them,
    so one task more than there are cores would double the time.
    """
    spark = df.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * spark.sparkContext.defaultParallelism)
    return df.repartition(tasks, key)


# A bitmap holds 32,768 bits; so many of them are 16 MB.
MOST_BITMAPS = 4096
BITS_PER_KEY = 8


def sifted(df: DataFrame, chosen: DataFrame, key: str) -> DataFrame:
    """``df`` without most of the rows whose ``key`` is not in ``chosen``; none that is gets lost.

    With up to 17 million chosen keys, about one in nine of the other rows
    stays, with more keys more of them, so an exact join has to follow.
    """
    bitmaps = min(MOST_BITMAPS, 1 + chosen.count() * BITS_PER_KEY // 32_768)

    def place(rows: DataFrame) -> DataFrame:
        hashed = F.pmod(F.xxhash64(key), F.lit(bitmaps * 32_768))
        return rows.withColumn("_bitmap", F.floor(hashed / 32_768)).withColumn("_bit", F.pmod(hashed, F.lit(32_768)))

    marked = place(chosen.select(key)).groupBy("_bitmap").agg(F.bitmap_construct_agg("_bit").alias("_bits"))
    octet = F.conv(F.hex(F.substring("_bits", F.floor(F.col("_bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.call_function("shiftright", octet, F.pmod("_bit", F.lit(8)).cast("int")).bitwiseAND(F.lit(1)) == 1
    return place(df).join(F.broadcast(marked), "_bitmap").where(is_set).drop("_bitmap", "_bit", "_bits")
