"""Benchmark items that documents repeat, found by fingerprints of item-sized windows.

Only windows that share a shingle with an item can resemble one. Those windows and the
items get a 64-bit SimHash each; blocks of its bits bring together all pairs within a
Hamming radius, and the shingles of both confirm them.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.exact_dedup import ascii_lower
from panelspark.session import materialize

WIDTH = 5
SIMILARITY = 0.75
BLOCKS, BLOCK_BITS, BLOCK_ERRORS = 8, 8, 2
RADIUS = BLOCKS * (BLOCK_ERRORS + 1) - 1  # within it, some block differs in BLOCK_ERRORS bits at most
LISTED_SHINGLES = 20_000     # benchmark shingles that become part of the plan at most
BROADCAST_SHINGLES = 500_000  # rows of the benchmark tables that are sent to every executor at most


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use the result several times."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def shingles(text: Column) -> Column:
    """Hashes of all shingles of five words in order; fewer words, and null, have none."""
    words = F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), "")
    return bound(words, lambda w: F.when(F.size(w) >= WIDTH, F.transform(
        F.sequence(F.lit(0), F.size(w) - WIDTH), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WIDTH)])))
        .otherwise(F.array().cast("array<bigint>")))


def simhash(hashes: Column) -> Column:
    """64 bits, each set if more of the shingles have it than not; repeated shingles weigh as often as they occur."""
    half = F.size(hashes) / 2
    ones = lambda bit: F.aggregate(hashes, F.lit(0), lambda n, h: n + F.getbit(h, bit))
    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("bigint"), lambda bits, bit: bits.bitwiseOR(
        F.when(ones(bit) > half, F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)).otherwise(F.lit(0).cast("bigint"))))


def weighted_similarity(a: Column, b: Column) -> Column:
    """Sum of the smaller over sum of the larger weights of all shingles, weighted by occurrences."""
    times = lambda hashes, h: F.size(F.filter(hashes, lambda x: x == h))
    common = F.aggregate(F.array_intersect(a, b), F.lit(0), lambda n, h: n + F.least(times(a, h), times(b, h)))
    return common / (F.size(a) + F.size(b) - common)


def blocks(bits: Column) -> Column:
    """Number and value of each block of the fingerprint."""
    value = lambda k: F.shiftrightunsigned(bits, k * BLOCK_BITS).bitwiseAND(F.lit(2 ** BLOCK_BITS - 1)).cast("int")
    return F.array(*[F.struct(F.lit(k).alias("block"), value(k).alias("value")) for k in range(BLOCKS)])


def find_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
               item_text_col: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """One row per document and benchmark item that some window of it resembles: the ids,
    ``start`` (number of words before the best window) and ``similarity``.

    A window has as many words as its item and begins with a shared shingle, or ends with
    the text: moving any other window right to its first shared shingle never makes it less
    similar. Items of fewer than five words, and null texts, match nothing. Rows that repeat
    a document id count as one document.
    """
    spark = docs.sparkSession
    bench = materialize(spark, items.select(F.col(item_col).alias("item_id"), shingles(F.col(item_text_col)).alias("item"))
                        .where(F.size("item") > 0).withColumn("bits", simhash(F.col("item"))), "benchmark-items")
    places = bench.select(F.size("item").alias("n"), F.explode("item").alias("hash")).distinct()
    n_places = places.count()
    small = F.broadcast if n_places <= BROADCAST_SHINGLES else lambda table: table

    rows = docs.select(F.col(id_col).alias("id"), shingles(F.col(text_col)).alias("all"))
    if n_places <= LISTED_SHINGLES:
        known = [r["hash"] for r in places.select("hash").distinct().collect()]
        rows = rows.where(F.exists("all", lambda h: h.isin(known)) if known else F.lit(False))
    else:
        rows = rows.withColumn("key", F.xxhash64("id", "all"))  # never null, unlike the id
        hits = rows.select("key", F.explode("all").alias("hash")).join(small(places.select("hash").distinct()), "hash", "left_semi")
        rows = rows.join(hits.select("key").distinct(), "key", "left_semi").drop("key")
    rows = materialize(spark, rows.withColumn("row", F.monotonically_increasing_id()), "benchmark-hits")

    shared = (rows.select("row", F.size("all").alias("size"), F.posexplode("all").alias("pos", "hash"))
              .join(small(places), "hash").groupBy("row", "size", "n").agg(F.array_sort(F.collect_set("pos")).alias("at")))
    # A window reaches the similarity only with so many shared shingles; the small number absorbs rounding
    least = F.greatest(F.lit(1), F.ceil((F.least("size", "n") + F.col("n")) * (similarity / (1 + similarity)) - 1e-6)).cast("int")
    enough = F.filter("at", lambda pos, i: F.get(F.col("at"), i + F.col("least") - 1) < pos + F.col("n"))
    starts = (shared.withColumn("least", least).select("row", "size", "n", F.explode(enough).alias("pos"))
              .select("row", "n", F.greatest(F.lit(0), F.least(F.col("pos"), F.col("size") - F.col("n"))).alias("start")).distinct())
    windows = (starts.join(rows, "row").select("id", "n", "start", F.slice("all", F.col("start") + 1, F.col("n")).alias("window"))
               .withColumn("window_bits", simhash(F.col("window"))))
    windows = windows.withColumn("key", F.explode(blocks(F.col("window_bits"))))

    masks = [sum(1 << b for b in chosen) for e in range(BLOCK_ERRORS + 1) for chosen in combinations(range(BLOCK_BITS), e)]
    near = (bench.select("item_id", "item", "bits", F.explode(blocks(F.col("bits"))).alias("own"))
            .select("item_id", "item", "bits", F.size("item").alias("n"), "own", F.explode(F.array(*map(F.lit, masks))).alias("mask"))
            .select("item_id", "item", "bits", "n", F.struct(F.col("own.block"), F.col("own.value").bitwiseXOR(F.col("mask")).alias("value")).alias("key")))
    if n_places <= LISTED_SHINGLES:
        near = F.broadcast(near)
    pairs = (windows.join(near, ["n", "key"]).where(F.bit_count(F.col("bits").bitwiseXOR(F.col("window_bits"))) <= RADIUS)
             .groupBy("id", "item_id", "start").agg(F.first("window").alias("window"), F.first("item").alias("item")))
    return (pairs.withColumn("similarity", weighted_similarity(F.col("window"), F.col("item")))
            .where(F.col("similarity") >= similarity)
            .groupBy(F.col("id").alias(id_col), F.col("item_id").alias(item_col))
            .agg(F.max(F.struct("similarity", -F.col("start"))).alias("best"))
            .select(id_col, item_col, (-F.col("best.col2")).alias("start"), "best.similarity"))


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat which benchmark items, and where."""
    return find_leaks(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
