"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

Vectors are compared as whole numbers and their scores are exact. The vectors are reduced
modulo several small primes; single-precision matrix products of the remainders stay below
2^24 and so lose nothing, and the remainders of a score together give back the score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.session import materialize

SCALE = 256          # steps of a component between 0 and 1
PARTNERS = 5         # positives of an anchor, and negatives of each positive
LOWEST_PERCENT = 80  # of a positive's score that its negatives reach at least
GROUPS = 32          # groups of rows at least; each is compared with all anchors in one task
GROUP_VALUES = 1 << 22  # components in a group at most, on average
TILE = 1 << 20       # scores in memory at once
SLAB = 64            # components whose products are summed in single precision
#: The seven largest primes below 2^10. Their product exceeds 2^64, and SLAB products of remainders around 0 stay below 2^24.
PRIMES = (1021, 1019, 1013, 1009, 997, 991, 983)


class Vectors:
    """Whole-numbered vectors and their remainders; the shorter ones end in zeros."""

    def __init__(self, rows: pa.Table, scale: int = SCALE):
        self.ids, self.labels = (rows.column(c).to_numpy() for c in ("id", "label"))
        lists = rows.column("vector").combine_chunks()
        lengths = np.diff(lists.offsets.to_numpy())
        self.values = np.zeros((len(lengths), lengths.max(initial=0)))
        self.values[np.arange(self.values.shape[1]) < lengths[:, None]] = np.floor(lists.flatten().to_numpy().astype(float) * scale)
        self.norm = float(np.sqrt((self.values ** 2).sum(axis=1).max(initial=0)))
        self.known: list[np.ndarray] = []

    def remainders(self, prime: int) -> np.ndarray:
        """The vectors modulo one of the primes, around 0."""
        while prime >= len(self.known):
            p = PRIMES[len(self.known)]
            rest = np.mod(self.values, p)
            self.known.append(np.where(rest > p // 2, rest - p, rest).astype(np.float32))
        return self.known[prime]


def exact_scores(one: Vectors, two: Vectors, rows: slice = slice(None)) -> np.ndarray:
    """Inner products of these rows of ``one`` with all rows of ``two`` as 64-bit integers."""
    largest = one.norm * two.norm  # no score is larger
    if largest >= 2 ** 63:
        raise ValueError("scores exceed 64-bit integers")
    digits, product, width = [], 1, min(one.values.shape[1], two.values.shape[1])
    for i, p in enumerate(PRIMES):
        if product > 2 * largest + 2:
            break
        a, b = one.remainders(i)[rows, :width], two.remainders(i)[:, :width]
        rest = sum((a[:, k:k + SLAB] @ b[:, k:k + SLAB].T).astype(np.int64) for k in range(0, max(width, 1), SLAB))
        # the score is a sum of digits times the products of the primes before them
        known = sum(digit * (weight % p) for digit, weight in digits)
        digits.append((np.mod((rest - known) * pow(product, -1, p), p), product))
        product *= p
    total = sum(digit.astype(np.uint64) * np.uint64(weight % 2 ** 64) for digit, weight in digits)
    negative = sum(digit * (weight / product) for digit, weight in digits) > 0.5
    return (total - negative * np.uint64(product % 2 ** 64)).view(np.int64)


def highest(scores: np.ndarray, among: np.ndarray, n: int) -> np.ndarray:
    """The n places with the highest scores; the first of equal ones."""
    if len(among) > n:
        found = scores[among]
        among = among[found >= np.partition(found, len(found) - n)[len(found) - n]]
    return among[np.argsort(-scores[among], kind="stable")[:n]]


def compared(vectors: DataFrame, anchors: DataFrame, groups: int, select: Callable, schema: str, scale: int) -> DataFrame:
    """What ``select`` finds for each anchor in each group of rows.

    Every group of ``vectors`` meets a copy of all ``anchors`` in one task, which holds the
    group and lets the anchors pass in batches. ``select(scores, rows, anchor)`` returns
    tuples that begin after the anchor's id in ``schema``.
    """
    columns = [f"`{c}`" for c in anchors.columns]
    rows = vectors.withColumn("turn", 2 * F.pmod(F.xxhash64("id"), F.lit(groups)))
    copies = anchors.select(*columns, F.explode(F.sequence(F.lit(1), F.lit(2 * groups - 1), F.lit(2))).alias("turn"))
    dealt = (rows.unionByName(copies, allowMissingColumns=True).repartitionById(groups, F.floor(F.col("turn") / 2).cast("int"))
             .sortWithinPartitions("turn", "id"))
    names = [part.split()[0] for part in schema.split(", ")]

    def search(batches) -> Iterator[pa.RecordBatch]:
        held, block = [], None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            turn = table.column("turn").to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(turn)) + 1), len(turn)]
            for a, z in zip(edges, edges[1:]):
                part = table.slice(a, z - a)
                if a < z and turn[a] % 2 == 0:
                    held.append(part)
                elif a < z and held:
                    block, found = block or Vectors(pa.concat_tables(held), scale), []
                    own, extra = Vectors(part, scale), part.drop_columns(["vector", "turn"]).to_pylist()
                    step = max(1, TILE // len(block.ids))
                    for i in range(0, len(extra), step):
                        for scores, anchor in zip(exact_scores(own, block, slice(i, i + step)), extra[i:i + step]):
                            found += [(anchor["id"], *row) for row in select(scores, block, anchor)]
                    if found:
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names)

    return dealt.mapInArrow(search, schema)


def mine_negatives(vectors: DataFrame, anchors: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                   scale: int = SCALE, partners: int = PARTNERS, lowest_percent: int = LOWEST_PERCENT) -> DataFrame:
    """One row per anchor, positive and hard negative: their ids, both scores, and the negative's ``rank``.

    ``anchors`` says which rows of ``vectors`` are anchors. An anchor's positives are the
    ``partners`` other rows of its label with the highest scores; a positive's negatives are
    the ``partners`` highest rows of other labels that score at most as high as the positive
    and reach ``lowest_percent`` of its score. Of equal scores the smaller id comes first.

    Ids are whole numbers. Rows without a label or vector, and vectors with a null or
    non-finite component, take no part. Shorter vectors count as ending in zeros. Rows that repeat an
    anchor's id are not its positives. Anchors without positives or negatives have no rows.
    """
    spark = vectors.sparkSession
    usable = vectors.where(F.col(label_col).isNotNull() & F.forall(vector_col, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))))
    rows = usable.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    queries = usable.where(anchors).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    values = rows.agg(F.sum(F.size("vector"))).first()[0] or 0
    groups = max(GROUPS, -(-values // GROUP_VALUES))

    def same_label(scores, rows, anchor):
        among = np.flatnonzero((rows.labels == anchor["label"]) & (rows.ids != anchor["id"]))
        best = highest(scores, among, partners)
        return zip(rows.ids[best].tolist(), scores[best].tolist())

    def other_labels(scores, rows, anchor):
        others = rows.labels != anchor["label"]
        for positive in anchor["positives"]:
            most = positive["score"]
            window = others & (scores <= most) & (scores >= -(-most * lowest_percent // 100))
            best = highest(scores, np.flatnonzero(window), partners)
            yield from ((positive["id"], most, *pair) for pair in zip(rows.ids[best].tolist(), scores[best].tolist()))

    first = lambda keys, score, other: F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(score), other))
    near = compared(rows, queries, groups, same_label, "id bigint, positive bigint, score bigint", scale)
    near = near.withColumn("rank", first(["id"], "score", "positive")).where(F.col("rank") <= partners)
    positives = near.groupBy("id").agg(F.collect_list(F.struct(F.col("positive").alias("id"), "score")).alias("positives"))
    paired = materialize(spark, queries.join(positives, "id"), "anchors")
    found = compared(rows, paired, groups, other_labels,
                     "anchor_id bigint, positive_id bigint, positive_score bigint, negative_id bigint, negative_score bigint", scale)
    return (found.withColumn("rank", first(["anchor_id", "positive_id"], "negative_score", "negative_id")).where(F.col("rank") <= partners)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
