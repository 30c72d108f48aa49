"""Document quality by gradient-boosted trees over document statistics.

The trees are grown on histograms of binned statistics and stored as flat arrays, so
that a whole batch of documents goes down all trees level by level in NumPy.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.shingles import encoded

BINS = 64
DEPTH = 4
SAMPLE_ROWS = 20_000  # labelled documents that the trees are fitted on at most

FEATURES = ("log_words", "word_length", "long_words", "distinct_words", "upper", "digits", "symbols", "pipes",
            "exclamations", "stops", "commas", "log_line_words", "repeated_lines", "common_word", "trailing_symbols",
            "non_ascii", "worst_part")

_CLASSES = np.full(256, 6, np.uint8)  # kinds of bytes: 0 lower, 1 upper, 2 digit, 3 blank, 4 stop or comma, 5 symbol, 6 other
_CLASSES[97:123], _CLASSES[65:91], _CLASSES[48:58] = 0, 1, 2
_CLASSES[[9, 10, 11, 12, 13, 32]] = 3
_CLASSES[list(b".,;:'\"-?()")] = 4
_CLASSES[list(b"!#$%&*+/<=>@[\\]^_`{|}~")] = 5
PART = 2048  # bytes of the parts whose share of capitals and symbols is taken for the worst part


def statistics(data: bytes) -> tuple[float, ...]:
    """The features of one whole text, in the order of ``FEATURES``."""
    words = data.split()
    if not words:
        return (0.0,) * len(FEATURES)
    n, size = len(words), len(data)
    lengths = np.fromiter(map(len, words), np.int64, n)
    kinds = _CLASSES[np.frombuffer(data, np.uint8)]
    counts = np.bincount(kinds, minlength=7)
    solid = max(1, size - counts[3])
    lines = [x for x in data.split(b"\n") if x.strip()]
    distinct = set(words)
    odd = np.add.reduceat((kinds == 1) | (kinds == 5), np.arange(0, size, PART), dtype=np.int64)
    spans = np.minimum(PART, size - np.arange(0, size, PART))
    marks = sum(map(words.count, (b"|", b"-", b"*")))
    return (np.log1p(n), lengths.mean(), (lengths > 14).mean(), len(distinct) / n, counts[1] / solid, counts[2] / solid,
            counts[5] / solid, marks / n, data.count(b"!") / n, data.count(b".") / n, data.count(b",") / n,
            np.log1p(n / len(lines)), 1 - len(set(lines)) / len(lines), data.lower().count(b" the ") / n,
            sum(data.count(x) for x in (b"% ", b"& ", b"$ ", b"# ", b"* ")) / n, counts[6] / solid,
            (odd / np.maximum(spans, PART // 4)).max())


class Trees(NamedTuple):
    """Complete binary trees of equal depth: node k has the children 2k+1 and 2k+2."""

    feature: np.ndarray    # trees x inner nodes
    threshold: np.ndarray  # trees x inner nodes; greater values go right
    leaf: np.ndarray       # trees x leaves
    start: float


def grow_trees(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = DEPTH, rate: float = 0.15,
               smoothing: float = 5.0) -> Trees:
    """Fit boosted trees to 0/1 labels by logistic loss.

    Every level builds one histogram a feature of the gradients and their weights and
    takes each node's best split. Without rows every score is 0.5.
    """
    inner = 2 ** depth - 1
    if not len(x):
        return Trees(np.zeros((1, inner), np.int64), np.zeros((1, inner)), np.zeros((1, inner + 1)), 0.0)
    rows, features = x.shape
    cuts = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(cuts[:, f], x[:, f], side="left") for f in range(features)])
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    start = float(np.log(share / (1 - share)))
    score = np.full(rows, start)
    out = Trees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        gradient, weight = y - p, p * (1 - p)
        node = np.zeros(rows, np.int64)
        for level in range(depth):
            nodes, first = 2 ** level, 2 ** level - 1
            place = (node - first) * BINS
            gain = np.empty((features, nodes, BINS - 1))
            for f in range(features):
                g = np.bincount(place + binned[f], gradient, nodes * BINS).reshape(nodes, BINS).cumsum(1)
                w = np.bincount(place + binned[f], weight, nodes * BINS).reshape(nodes, BINS).cumsum(1)
                left, right = g[:, :-1], g[:, -1:] - g[:, :-1]
                gain[f] = left ** 2 / (w[:, :-1] + smoothing) + right ** 2 / (w[:, -1:] - w[:, :-1] + smoothing)
            best = gain.transpose(1, 0, 2).reshape(nodes, -1).argmax(1)
            feature, cut = best // (BINS - 1), best % (BINS - 1)
            out.feature[t, first:first + nodes], out.threshold[t, first:first + nodes] = feature, cuts[cut, feature]
            own = node - first
            node = 2 * node + 1 + (binned[feature[own], np.arange(rows)] > cut[own])
        leaf = node - inner
        out.leaf[t] = rate * (np.bincount(leaf, gradient, inner + 1) / (np.bincount(leaf, weight, inner + 1) + smoothing))
        score += out.leaf[t][leaf]
    return out


def score_rows(model: Trees, x: np.ndarray) -> np.ndarray:
    """Probability of label 1 for every row of features."""
    trees, inner = model.feature.shape
    node = np.zeros((len(x), trees), np.int64)
    at, row = np.arange(trees), np.arange(len(x))[:, None]
    for _ in range(int(np.log2(inner + 1))):
        node = 2 * node + 1 + (x[row, model.feature[at, node]] > model.threshold[at, node])
    return 1 / (1 + np.exp(-(model.start + model.leaf[at, node - inner].sum(1))))


def _features(texts: list[bytes]) -> np.ndarray:
    return np.array([statistics(t) for t in texts], dtype=np.float64).reshape(-1, len(FEATURES))


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", sample_rows: int = SAMPLE_ROWS) -> Trees:
    """Trees fitted on labelled documents, all of them or the ``sample_rows`` with the
    smallest hash of the id.

    Executors turn the texts into statistics; those of the sample reach the driver
    (17 numbers a row). Rows with a null label or id are left out.
    """
    known = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
             .groupBy(id_col).agg(F.max(label_col).cast("double").alias("_label"))
             .orderBy(F.xxhash64(id_col), id_col).limit(sample_rows))

    def measure(batches):
        for batch in batches:
            x = _features(encoded(batch.column(0)))
            yield pa.RecordBatch.from_arrays([pa.array(list(x), pa.list_(pa.float64())), batch.column(1)], ["x", "y"])

    chosen = docs.select(id_col, text_col).join(F.broadcast(known), id_col).select(text_col, "_label")
    rows = chosen.mapInArrow(measure, "x array<double>, y double").toArrow()
    x = np.array(rows["x"].to_pylist(), dtype=np.float64).reshape(-1, len(FEATURES))
    y = rows["y"].to_numpy()
    order = np.lexsort([*x.T, y])  # the same trees whatever order the rows come in
    return grow_trees(x[order], y[order])


def score_quality(docs: DataFrame, model: Trees, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """The rows with the probability that the text is good. Null counts as an empty text;
    an existing column of that name is replaced."""
    kept = docs.drop(score_col)
    place = kept.columns.index(text_col)

    def score(batches):
        for batch in batches:
            scores = pa.array(score_rows(model, _features(encoded(batch.column(place)))), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, score_col])

    return kept.mapInArrow(score, kept.withColumn(score_col, F.lit(None).cast("double")).schema)


def held_out(id_col: str = "doc_id"):
    """Whether a document is kept from fitting: a third of all ids, by the CRC-32 of the id as text."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, from trees that have not seen the held-out third."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out())
    scored = score_quality(docs, fit_quality(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
