"""Byte strings that repeat anywhere in a corpus, found by merging sorted suffixes.

Every string of 200 bytes holds an anchor: the 64-byte piece with the smallest hash in it.
Equal strings have equal anchors, so only suffixes at anchors whose piece occurs more than
once can begin or continue a repeat. Tasks sort those suffixes, store them front-coded
(shared prefix length and rest) and exchange them by piece; a loser tree merges the runs
and compares two suffixes only beyond the prefix that they are known to share. Suffixes
with a common piece then stand side by side, and their surroundings give the repeats.
"""

from __future__ import annotations

import hashlib
import pickle
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.shingles import _BASE, _BYTE_KEYS, _powers, encoded, mix
from panelspark.session import materialize

LENGTH = 200           # bytes of the strings that may not repeat
PIECE = 64             # bytes of an anchor's piece
REACH = LENGTH - PIECE  # an anchor lies at most this far behind the start of its string
RUN_SUFFIXES = 100_000  # suffixes that are merged in one place on average
PAIRWISE = 64          # contexts of one piece that are compared pair by pair at most
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))


def _sliding(values: np.ndarray, width: int, least) -> np.ndarray:
    """The minimum or maximum of every ``width`` neighbours."""
    size = 1
    while size * 2 <= width:
        values, size = least(values[:-size], values[size:]), size * 2
    return least(values[:len(values) - (width - size)], values[width - size:])


def anchors(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all anchors of a text, and the hashes of their pieces."""
    n = len(data)
    if n < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    inverse = np.full(n, _INVERSE, np.uint64)
    inverse[0] = 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_KEYS[np.frombuffer(data, np.uint8)] * _powers(n)[:n], dtype=np.uint64)])
    pieces = mix((sums[PIECE:] - sums[:-PIECE]) * np.cumprod(inverse, dtype=np.uint64)[:n - PIECE + 1])
    least = _sliding(pieces, REACH + 1, np.minimum)
    padded = np.concatenate([np.zeros(REACH, np.uint64), least, np.zeros(REACH, np.uint64)])
    at = np.flatnonzero(_sliding(padded, REACH + 1, np.maximum) == pieces)
    return at, pieces[at]


def shared_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix, of which ``known`` bytes need no comparison."""
    end = min(len(a), len(b))
    while known < end and a[known:known + 16] == b[known:known + 16]:
        known += 16
    known = min(known, end)
    while known < end and a[known] == b[known]:
        known += 1
    return known


def front_code(suffixes: list[bytes]) -> list[tuple[int, bytes]]:
    """Sorted suffixes as the length shared with the one before, and the rest."""
    coded, last = [], b""
    for s in suffixes:
        shared = shared_prefix(last, s)
        coded.append((shared, s[shared:]))
        last = s
    return coded


def merge_runs(runs: list[list[tuple[int, bytes]]]) -> Iterator[tuple[int, bytes, int, int]]:
    """Merge front-coded runs: length shared with the suffix before, the suffix, its run and place.

    A loser tree holds each run's next suffix with the length that it shares with the
    suffix that beat it. Of two candidates the one that shares more with the last output
    is smaller; only if both share as much are the bytes beyond compared.
    """
    count = 1 << max(0, len(runs) - 1).bit_length()
    suffix: list[bytes | None] = [r[0][1] if r else None for r in runs] + [None] * (count - len(runs))
    shared, place, losers = [0] * count, [0] * count, [0] * count

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser."""
        if suffix[a] is None or suffix[b] is None:
            return (b, a) if suffix[a] is None else (a, b)
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        known = shared_prefix(suffix[a], suffix[b], shared[a])
        a, b = (a, b) if suffix[a][known:known + 1] <= suffix[b][known:known + 1] else (b, a)
        shared[b] = known
        return a, b

    def start(node: int) -> int:
        if node >= count:
            return node - count
        winner, losers[node] = play(start(2 * node), start(2 * node + 1))
        return winner

    winner = start(1) if count > 1 else 0
    while suffix[winner] is not None:
        yield shared[winner], suffix[winner], winner, place[winner]
        place[winner] += 1
        if place[winner] < len(runs[winner]):
            shared[winner], rest = runs[winner][place[winner]]
            suffix[winner] = suffix[winner][:shared[winner]] + rest
        else:
            suffix[winner] = None
        node = (winner + count) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2


class Context(NamedTuple):
    """Text around an anchor's piece, and all places that have exactly this text."""

    right: bytes    # from the piece on
    left: bytes     # before the piece, backwards
    shared: int     # bytes that ``right`` shares with the context before
    places: list


def repeats_among(group: list[Context]) -> list[tuple[int, int] | None]:
    """For contexts of one common piece, sorted by ``right``: the least and the greatest
    distance from the piece back to the start of a string that occurs at another place.

    A context with several places repeats as far as its text reaches. The others are
    compared with each neighbour, or in large groups string by string.
    """
    whole = [(max(0, LENGTH - len(c.right)), min(REACH, len(c.left))) for c in group]
    found: list[tuple[int, int] | None] = [w if len(c.places) > 1 and w[0] <= w[1] else None for c, w in zip(group, whole)]
    single = [i for i, c in enumerate(group) if len(c.places) == 1 and whole[i][0] <= whole[i][1]]
    add = lambda i, low, high: (min(found[i][0], low), max(found[i][1], high)) if found[i] else (low, high)
    if len(group) > PAIRWISE and single:
        for back in range(REACH + 1):
            seen: dict[bytes, int] = {}
            for i, c in enumerate(group):
                if whole[i][0] <= back <= whole[i][1]:
                    other = seen.setdefault(c.left[:back] + b"|" + c.right[:LENGTH - back], i)
                    if other != i:
                        found[i], found[other] = add(i, back, back), add(other, back, back)
        return found
    for i in single:
        for others in (range(i - 1, -1, -1), range(i + 1, len(group))):
            after = LENGTH
            for j in others:
                after = min(after, group[max(j, i) if j > i else j + 1].shared)
                low, high = max(0, LENGTH - after), shared_prefix(group[i].left, group[j].left)
                if low <= high:
                    found[i] = add(i, low, high)
                if found[i] == whole[i]:
                    break
    return found


def _measure(batches):
    for batch in batches:
        for i in range(0, batch.num_rows, 500):
            part = batch.slice(i, 500)
            texts = encoded(part.column(1))
            at, pieces = zip(*map(anchors, texts))
            yield pa.RecordBatch.from_arrays([
                part.column(0), pa.array([hashlib.md5(t).digest() for t in texts], pa.binary()), pa.array(map(len, texts), pa.int64()),
                pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string()), pa.array(at, pa.list_(pa.int64())),
                pa.array([p.view(np.int64) for p in pieces], pa.list_(pa.int64()))], ["id", "text_key", "n_bytes", "sha256", "places", "pieces"])


def _sorted_runs(places: int):
    def write(batches):
        runs: dict[int, dict] = {}
        for batch in batches:
            for key, text, at in zip(*(batch.column(i) for i in range(3))):
                key, text = key.as_py(), text.as_py()
                for p in at.as_py():
                    around = text[p:p + LENGTH], text[max(0, p - REACH):p][::-1]
                    runs.setdefault(zlib.crc32(text[p:p + PIECE]) % places, {}).setdefault(around, []).append((key, p))
        for place, contexts in runs.items():
            rows = sorted(contexts.items())
            data = pickle.dumps((front_code([r[0][0] for r in rows]), [(r[0][1], r[1]) for r in rows]))
            yield pa.RecordBatch.from_arrays([pa.array([place], pa.int64()), pa.array([zlib.compress(data, 1)], pa.binary())], ["place", "run"])
    return write


def _merged(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated stretches around the anchors, for one place of merging after another."""
    def stretches(runs):
        group: list[Context] = []
        known: dict[bytes, Context] = {}  # by the left side, among contexts with the same right side
        out: list[tuple[bytes, int, int]] = []

        def finish():
            for c, backs in zip(group, repeats_among(group)):
                if backs:  # all these strings hold the piece, so they form one stretch
                    out.extend((key, p - backs[1], p - backs[0] + LENGTH) for key, p in c.places)

        least = 0  # shared with the last context of the group
        for shared, right, run, i in merge_runs([r[0] for r in runs]):
            if shared < PIECE:
                finish()
                group, known, least = [], {}, LENGTH
            left, places = runs[run][1][i]
            if not group or right != group[-1].right:
                known = {}
            least = min(least, shared)
            if left in known:
                known[left].places.extend(places)
            else:
                known[left] = Context(right, left, least, places)
                group.append(known[left])
                least = LENGTH
        finish()
        columns = list(zip(*out)) or [(), (), ()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.int64(), pa.int64()))], ["text_key", "start", "end"])

    current, runs = None, []
    for batch in batches:
        for place, run in zip(batch.column(0).to_pylist(), batch.column(1)):
            if place != current and runs:
                yield stretches(runs)
                runs = []
            current = place
            runs.append(pickle.loads(zlib.decompress(run.as_py())))
    if runs:
        yield stretches(runs)


def cut(text: bytes, stretches: list[tuple[int, int]]) -> tuple[bytes, list[tuple[int, int]]]:
    """The text without the stretches, and these joined where they touch or overlap."""
    spans: list[list[int]] = []
    for start, end in sorted(stretches):
        if spans and start <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], end)
        else:
            spans.append([start, end])
    edges = [0, *(x for s in spans for x in s), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])), [tuple(s) for s in spans]


def _cut_rows(batches):
    for batch in batches:
        rows = []
        for key, text, stretches in zip(*(batch.column(i) for i in range(3))):
            kept, spans = cut(text.as_py(), [(s["start"], s["end"]) for s in stretches.as_py()])
            rows.append((key.as_py(), [{"start": a, "end": b} for a, b in spans], hashlib.sha256(kept).hexdigest()))
        columns = list(zip(*rows)) or [(), (), ()]
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.binary(), span, pa.string()))], ["text_key", "spans", "kept_sha256"])


def find_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the id, ``n_bytes``, ``spans`` (start and end of the repeated
    stretches, in UTF-8 bytes) and ``kept_sha256`` of what lies outside them.

    A byte is repeated if some string of 200 bytes over it also starts anywhere else, in
    the same text or another. Null counts as empty; texts under 200 bytes repeat nothing.
    Whole texts that occur more than once are repeated throughout and take part in the
    search for others only once. Hand ``spans`` to :func:`cut` for the remaining text.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    measured = materialize(spark, rows.mapInArrow(
        _measure, f"id {kind}, text_key binary, n_bytes bigint, sha256 string, places array<bigint>, pieces array<bigint>"), "anchors")
    copies = measured.where(F.col("n_bytes") >= LENGTH).groupBy("text_key").agg(F.count(F.lit(1)).alias("copies"), F.first("places").alias("places"), F.first("pieces").alias("pieces"))
    found = copies.select("text_key", F.explode(F.arrays_zip("places", "pieces")).alias("a")).select("text_key", "a.places", "a.pieces")
    repeated = materialize(spark, found.groupBy("pieces").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("pieces"), "repeated-pieces")
    wanted = found.join(repeated, "pieces").groupBy("text_key").agg(F.collect_list("places").alias("places"))
    texts = rows.select(F.unhex(F.md5("text")).alias("text_key"), "text").join(wanted, "text_key")
    texts = materialize(spark, texts.groupBy("text_key").agg(F.first("text").alias("text"), F.first("places").alias("places")), "repeating-texts")

    places = 1 + (texts.agg(F.sum(F.size("places"))).first()[0] or 0) // RUN_SUFFIXES
    runs = texts.mapInArrow(_sorted_runs(places), "place bigint, run binary")
    merged = runs.repartition("place").sortWithinPartitions("place").mapInArrow(_merged, "text_key binary, start bigint, `end` bigint")
    stretches = merged.groupBy("text_key").agg(F.collect_list(F.struct("start", "end")).alias("stretches"))
    results = texts.select("text_key", "text").join(stretches, "text_key").mapInArrow(
        _cut_rows, "text_key binary, spans array<struct<start: bigint, `end`: bigint>>, kept_sha256 string")
    whole = F.array(F.struct(F.lit(0).cast("bigint").alias("start"), F.col("n_bytes").alias("end")))
    none = F.array().cast("array<struct<start: bigint, `end`: bigint>>")
    again = F.coalesce(F.col("copies") > 1, F.lit(False))
    return (measured.select("id", "text_key", "n_bytes", "sha256").join(copies.select("text_key", "copies"), "text_key", "left")
            .join(results, "text_key", "left").select(
                F.col("id").alias(id_col), "n_bytes", F.when(again, whole).otherwise(F.coalesce("spans", none)).alias("spans"),
                F.when(again, F.sha2(F.lit(b""), 256)).otherwise(F.coalesce("kept_sha256", "sha256")).alias("kept_sha256")))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats elsewhere, and a digest of what remains."""
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return find_repeats(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("bigint").alias("n_spans"), "kept_sha256")
