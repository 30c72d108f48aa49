"""Mixing document sources to target shares of words by repetition and seeded draws."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.session import materialize

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3.0
DRAW_BITS, STEP_BITS = 40, 10
BROADCAST_SOURCES = 100_000  # rows of the rate table that are sent to every executor at most


def word_count(text: Column) -> Column:
    """Number of words; a word is a run of characters other than space and 0x09-0x0D."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(docs: DataFrame, source_col: str = "source", text_col: str = "text",
                   weights: tuple[float, ...] = WEIGHTS, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """One row per source: ``source_size`` and ``target`` in words, and their ratio ``rate``.

    The sources, ordered by code point with null last, take the weights in turn and
    share the words of all documents by them. No target exceeds ``max_repeats`` times
    its source's size: sources are filled in the order in which they reach that limit,
    and what is left goes to the others by weight. Sources without words get 0.
    """
    sizes = (docs.groupBy(F.col(source_col).alias("source"))
             .agg(F.sum(word_count(F.col(text_col))).alias("source_size")))
    # the windows below run over one row per source
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*map(F.lit, weights)), turn % len(weights))
    limits = (sizes.withColumn("weight", weight)
              .withColumn("limit", F.col("source_size") * F.lit(float(max_repeats))))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    after = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    level = (limits.withColumn("level", left / F.sum("weight").over(after))
             .withColumn("free", F.col("level") * F.col("weight") < F.col("limit")))
    shared = F.first(F.when(F.col("free"), F.col("level")), ignorenulls=True).over(everything)
    target = F.least(F.col("limit"), F.coalesce(shared * F.col("weight"), F.col("limit")))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    return (level.withColumn("target", target)
            .select("source", "source_size", "target", F.least(rate, F.lit(float(max_repeats))).alias("rate")))


def free_name(docs: DataFrame, name: str) -> str:
    """The name with as many underscores before it as keep it apart from the table's columns."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name = f"_{name}"
    return name


def _small(table: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(table) if rows <= BROADCAST_SOURCES else table


def draw_limits(sizes: DataFrame, rates: DataFrame, n_sources: int) -> DataFrame:
    """Per source the limit below which a draw wins one more copy, so that the words won add up to the open part of the target.

    ``sizes`` has a row per document with ``source``, ``draw`` and ``size``. The limit is found
    a few bits at a time: each pass adds up the words by the next bits of the draw and goes on
    within the range where they reach the open part. It ends within half a document of it.
    """
    spark = sizes.sparkSession
    found = rates.select("source", (F.col("target") - F.floor("rate") * F.col("source_size")).alias("open"), F.lit(0).cast("bigint").alias("range"))
    for left in range(DRAW_BITS - STEP_BITS, -1, -STEP_BITS):
        inside = sizes.join(_small(found, n_sources).withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
        words = (inside.where(F.shiftright("draw", left + STEP_BITS) == F.col("range"))
                 .groupBy("source", "open", F.shiftright("draw", left).alias("range")).agg(F.sum("size").alias("words")))
        until = F.sum("words").over(Window.partitionBy("source").orderBy("range"))  # a source has 2^STEP_BITS ranges at most
        reached = words.withColumn("until", until).where((F.col("until") > F.col("open")) & (F.col("words") > 0))
        first = reached.groupBy("source").agg(F.min_by(F.struct(
            (F.col("open") - F.col("until") + F.col("words")).alias("open"), "range", "words"), "range").alias("first")).select("source", "first.*")
        found = materialize(spark, first, "draw-limits")
    return found.select("source", (F.col("range") + (2 * F.col("open") > F.col("words")).cast("bigint")).alias("limit"))


def with_copies(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source",
                text_col: str = "text", seed: int = 17, weights: tuple[float, ...] = WEIGHTS,
                max_repeats: float = MAX_REPEATS, mix_col: str = "_mix") -> DataFrame:
    """The documents with a struct column ``mix_col``: the source's size and target, and
    ``copies``, how often the mix takes the document.

    That is the whole part of the source's rate, and one more if a hash of the id and the
    seed falls below the source's limit. A document wins it with a probability equal to the
    fraction, and the limit is set so that the source's words meet its target. Reruns agree.
    Rows that repeat an id share its draw.
    """
    spark = docs.sparkSession
    rates = materialize(spark, source_targets(docs, source_col, text_col, weights, max_repeats), "source-targets")
    n_sources = rates.count()
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(1 << DRAW_BITS))
    sizes = docs.select(F.col(source_col).alias("source"), draw.alias("draw"), word_count(F.col(text_col)).alias("size"))
    limits = draw_limits(materialize(spark, sizes, "document-sizes"), rates, n_sources).withColumnRenamed("source", "_source")
    # without a limit, either no word is open or all of the source's are
    everything = F.when(F.col("target") > F.floor("rate") * F.col("source_size"), F.lit(1 << DRAW_BITS)).otherwise(F.lit(0))
    plan = (rates.join(limits, F.col("source").eqNullSafe(F.col("_source")), "left")
            .select("source", "source_size", "target", F.floor("rate").alias("whole"), F.coalesce("limit", everything).alias("limit")))
    name = free_name(docs, mix_col)
    found = _small(materialize(spark, plan, "source-plan").select(F.struct("*").alias(name)), n_sources)
    own = lambda field: F.col(name)[field]
    copies = own("whole") + (draw < own("limit")).cast("bigint")
    return (docs.join(found, F.col(source_col).eqNullSafe(own("source")))
            .withColumn(name, F.struct(own("source_size").alias("source_size"), own("target").alias("target"), copies.alias("copies"))))


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """Every document as often as the mix takes it, with its own columns only."""
    mix, copy = free_name(docs, "_mix"), free_name(docs, "_copy")
    repeats = F.explode(F.array_repeat(F.lit(0), F.col(mix)["copies"].cast("int"))).alias(copy)
    return with_copies(docs, mix_col=mix, **options).select(*[F.col(f"`{c}`") for c in docs.columns], repeats).drop(copy)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix takes, beside its source's size and target."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    size = word_count(F.col("text"))
    return with_copies(docs).select(
        "doc_id", size.alias("size"), F.col("_mix.source_size"), F.col("_mix.target"),
        (size * F.col("_mix.copies")).alias("taken"))
