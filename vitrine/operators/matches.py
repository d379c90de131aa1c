"""The same garment in other shops: a similarity join over the words of products.

Two sets of words can only be similar enough if they share one of their rarest
words: of n words, the first n - t * n + 1 by frequency. So sets that share a
word outside the most frequent ones are found by those words, most pairs being
dropped by two bitmaps of their words alone. What sets share besides is counted
exactly in bitmaps of the most frequent words, pack by pack, for sets that
consist mostly of them. Products with equal words are compared once.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import packs as packs_of_sets
from ..functions.text import normalize
from ..plans.broadcast import bounded, spread
from ..sources.tables import Crawl

# The comparison travels to the executors with the task, as they need not have this library installed.
cloudpickle.register_pickle_by_value(packs_of_sets)

# The least similarity as a fraction, so that it is compared exactly.
SIMILAR = (3, 5)
# So many of the most frequent words have a bit of their own: two 64-bit maps.
FREQUENT = 128
# The most sets of one shop and size that are compared with others at once.
PACK = 16_384


def product_words(stored: DataFrame) -> DataFrame:
    """``shop, id, words``: the distinct words of each product's name, colour and description, sorted; none without words."""
    text = F.concat_ws(" ", *[normalize(F.col(f"data.{name}")) for name in ("name", "color", "description")])
    words = F.array_sort(F.array_distinct(F.filter(F.split(text, "[ \n\t]+"), lambda word: word != "")))
    return stored.select("shop", "id", words.alias("words")).where((F.size("words") > 0) & F.col("shop").isNotNull())


def bitmaps(words: Column) -> list[Column]:
    """Two 64-bit maps with a bit for each word's hash; sets differ in at least as many words as their maps in bits."""
    def mapped(half: int) -> Column:
        own = F.filter(F.transform(words, lambda word: F.pmod(F.xxhash64(word), F.lit(128)).cast("int")), lambda bit: (bit >= 64) == bool(half))
        return F.aggregate(own, F.lit(0).cast("long"), lambda done, bit: done.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit % 64)))

    return [mapped(half).alias(f"map_{half}") for half in (0, 1)]


def set_words(c: Crawl, sets: DataFrame, least: tuple[int, int]) -> DataFrame:
    """``shop, first_id, size, own_0, own_1, rare``: each set's frequent words as bits, and the others among its rarest."""
    part, whole = least
    each = sets.select("shop", "first_id", F.explode("words").alias("word"))
    uses = c.stage("word_uses", lambda: each.groupBy("word").agg(F.count("*").alias("uses")))
    frequent = uses.orderBy(F.desc("uses"), F.desc("word")).limit(FREQUENT).agg(F.sort_array(F.collect_list("word")).alias("words"))
    bits = frequent.select(F.posexplode("words").alias("bit", "word"))
    size = F.size("rarest")
    shared = F.slice("rarest", F.lit(1), size - F.floor((part * size + whole - 1) / whole).cast("int") + 1)

    def own(half: int) -> Column:
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bit") % 64)
        return F.bit_or(F.when(F.floor(F.col("bit") / 64) == half, bit).otherwise(F.lit(0).cast("long"))).alias(f"own_{half}")

    return each.join(uses.join(F.broadcast(bits), "word", "left"), "word").groupBy("shop", "first_id").agg(
        F.array_sort(F.collect_list(F.struct("uses", "word", "bit"))).alias("rarest"), own(0), own(1)).select(
        "shop", "first_id", size.alias("size"), "own_0", "own_1", F.filter(shared, lambda word: word["bit"].isNull())["word"].alias("rare"))


def alike_by_rare_words(c: Crawl, sets: DataFrame, ranked: DataFrame, least: tuple[int, int]) -> DataFrame:
    """``shop, first_id, match_shop, match_id, similarity`` of all similar sets that share a word outside the frequent ones."""
    part, whole = least
    rare = ranked.select("shop", "first_id", F.explode("rare").alias("word"))
    posted = c.stage("rare_words", lambda: rare.join(
        sets.select("shop", "first_id", "words", F.size("words").alias("size"), *bitmaps(F.col("words"))), ["shop", "first_id"]))

    one = posted.select("word", *[F.col(name).alias(f"a_{name}") for name in posted.columns if name != "word"])
    two = posted.select("word", *[F.col(name).alias(f"b_{name}") for name in posted.columns if name != "word"])
    a, b = F.col("a_size"), F.col("b_size")
    apart = sum(F.bit_count(F.col(f"a_map_{half}").bitwiseXOR(F.col(f"b_map_{half}"))) for half in (0, 1))
    near = (whole * F.least(a, b) >= part * F.greatest(a, b)) & (apart * (part + whole) <= (whole - part) * (a + b))
    met = one.join(two, "word").where((F.col("a_shop") != F.col("b_shop")) & near)
    common = met.select("a_shop", "a_first_id", "b_shop", "b_first_id", (a + b).alias("both"), F.size(F.array_intersect("a_words", "b_words")).alias("common"))
    return common.where(whole * F.col("common") >= part * (F.col("both") - F.col("common"))).select(
        F.col("a_shop").alias("shop"), F.col("a_first_id").alias("first_id"), F.col("b_shop").alias("match_shop"),
        F.col("b_first_id").alias("match_id"), (F.col("common") / (F.col("both") - F.col("common"))).alias("similarity"))


MATCHES = "shop string, first_id string, match_shop string, match_id string, similarity double"


def frequent_packs(c: Crawl, ranked: DataFrame, least: tuple[int, int]) -> DataFrame:
    """``shop, size, piece, sets``: sets that can be similar by their frequent words alone, sorted by id."""
    part, whole = least
    mostly = ranked.where(whole * (F.bit_count("own_0") + F.bit_count("own_1")) >= part * F.col("size"))
    pieces = mostly.groupBy("shop", "size").agg(F.ceil(F.count("*") / PACK).alias("pieces"))
    return c.stage("frequent_packs", lambda: mostly.join(pieces, ["shop", "size"]).groupBy(
        "shop", "size", F.pmod(F.xxhash64("first_id"), "pieces").alias("piece")).agg(
        F.array_sort(F.collect_list(F.struct("first_id", "own_0", "own_1"))).alias("sets")))


def closest_by_frequent_words(packs: DataFrame, least: tuple[int, int]) -> DataFrame:
    """``shop, first_id, match_shop, match_id, similarity``: each set's best match in every other shop, counting frequent words alone.

    Every pack meets those of other shops whose sizes allow a match, the
    closest sizes first.
    """
    part, whole = least
    pack = F.struct("shop", "size", "piece").alias("pack")
    sizes = F.sequence(F.ceil(part * F.col("size") / whole), F.floor(whole * F.col("size") / part)).cast("array<int>")
    reach = packs.select(pack, F.explode(sizes).alias("size"))
    own = F.col("pack.size")
    met = packs.join(bounded(reach), "size").where(F.col("shop") != F.col("pack.shop")).select(
        "pack", (F.least("size", own) / F.greatest("size", own)).alias("most"), "shop", "size", "sets")
    # more than any similarity, so that a pack comes before those it meets
    rows = packs.select(pack, F.lit(2.0).alias("most"), "shop", "size", "sets").unionByName(met)

    return spread(rows, "pack").sortWithinPartitions("pack", F.desc("most")).select("most", "shop", "size", "sets").mapInArrow(
        packs_of_sets.closest(part / whole), MATCHES)


def shop_matches(c: Crawl, least: tuple[int, int] = SIMILAR) -> DataFrame:
    """``id, match_shop, match_id, similarity``: each product's most similar one in every other shop that has any.

    The similarity is the share of words that two products have in common, at
    least ``least``; of equally similar products the one with the smallest id
    is named.
    """
    products = c.stage("product_words", lambda: product_words(c.stored))
    sets = c.stage("word_sets", lambda: products.groupBy("shop", "words").agg(F.min("id").alias("first_id")))
    ranked = c.stage("ranked_words", lambda: set_words(c, sets, least))
    # two sets that share a rare word too are in both tables, and their true similarity is the greater one
    alike = alike_by_rare_words(c, sets, ranked, least).unionByName(closest_by_frequent_words(frequent_packs(c, ranked, least), least))
    best = alike.groupBy("shop", "first_id", "match_shop").agg(
        F.min(F.struct((-F.col("similarity")).alias("order"), F.col("match_id").alias("id"))).alias("best"))
    return products.join(sets.join(best, ["shop", "first_id"]), ["shop", "words"]).select(
        "id", "match_shop", F.col("best.id").alias("match_id"), (-F.col("best.order")).alias("similarity"))
