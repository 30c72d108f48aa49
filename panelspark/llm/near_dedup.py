"""Near-duplicate documents: MinHash signatures find candidate pairs, the full shingle sets confirm them.

A signature has 60 symbols in 10 chunks. Each chunk gives six keys, each leaving one
symbol out: two documents whose signatures differ in at most 19 symbols have some chunk
with at most one error, and so share a key. At a similarity of 0.75 a pair differs in 15
symbols on average; it stays without a common key with a probability of about 0.0005.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.components import connected_components
from panelspark.llm.shingles import chunks, encoded, mix, shingle_hashes
from panelspark.session import materialize

SIMILARITY_PERCENT = 75
CHUNKS, CHUNK_SYMBOLS = 10, 6
SYMBOLS = CHUNKS * CHUNK_SYMBOLS
SKETCH_BITS = 2       # low bits of every symbol kept for comparing two signatures
SKETCH_DISTANCE = 38  # differing bits of 120, as many as the 19 differing symbols that the keys allow can have
PARITY_WORDS = 8      # 64-bit words of the short bitmap that bounds how many shingles two sets differ in
CENTRAL_ROUNDS = 2    # rounds that compare with central documents before all remaining pairs

_RANDOM = np.random.default_rng(7)
_FACTORS = _RANDOM.integers(1, 2**32, SYMBOLS, dtype=np.uint32) | np.uint32(1)
_TERMS = _RANDOM.integers(0, 2**32, SYMBOLS, dtype=np.uint32)


def signatures(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The smallest of the permuted shingle hashes, for each text (none empty) and permutation."""
    x = (hashes >> np.uint64(32)).astype(np.uint32)
    return np.stack([np.minimum.reduceat(x * a + b, first) for a, b in zip(_FACTORS, _TERMS)], axis=1)


def chunk_keys(signature: np.ndarray) -> np.ndarray:
    """Per text, a hash for each chunk and each symbol left out of it."""
    parts = signature.reshape(-1, CHUNKS, CHUNK_SYMBOLS).astype(np.uint64)
    places = np.arange(1, SYMBOLS + 1, dtype=np.uint64).reshape(CHUNKS, CHUNK_SYMBOLS)
    terms = mix((parts << np.uint64(8)) | places)
    return mix(terms.sum(axis=2, dtype=np.uint64, keepdims=True) - terms + mix(places)).reshape(-1, SYMBOLS)


def sketches(signature: np.ndarray) -> np.ndarray:
    """The low bits of all symbols, packed into two 64-bit integers a text."""
    bits = (signature[:, :, None] >> np.arange(SKETCH_BITS, dtype=np.uint32)) & np.uint32(1)
    flat = np.zeros((len(signature), 128), np.uint8)
    flat[:, :SYMBOLS * SKETCH_BITS] = bits.reshape(len(signature), -1)
    return np.packbits(flat, axis=1).view(np.int64)


def parities(hashes: np.ndarray, words: int = PARITY_WORDS) -> np.ndarray:
    """For each of 64 classes of shingles a word whether the set holds an odd number of them.

    Every shingle that only one of two sets holds changes one bit: the bitmaps of two sets
    never differ in more bits than the sets in shingles.
    """
    odd = np.bincount((hashes % np.uint64(64 * words)).astype(np.int64), minlength=64 * words) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _sign(batches):
    """Id, set size, 128-bit key of the set, chunk keys, sketch and parity bitmap of each text."""
    for batch in batches:
        texts = encoded(batch.column(1))
        for a, z in chunks(texts):
            hashes, first = shingle_hashes(texts[a:z])
            sets = [np.unique(hashes[i:j]) for i, j in zip(first, first[1:])]
            full = np.flatnonzero(np.diff(first))
            keys, sketch = np.zeros((0, SYMBOLS), np.uint64), np.zeros((0, 2), np.int64)
            if len(full):
                signature = signatures(hashes, first[:-1][full])
                keys, sketch = chunk_keys(signature), sketches(signature)
            rows = dict(zip(full, range(len(full))))
            pick = lambda values, i: values[rows[i]] if i in rows else None
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(a, z - a), pa.array(map(len, sets), pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                pa.array([pick(keys.view(np.int64), i) for i in range(z - a)], pa.list_(pa.int64())),
                pa.array([pick(sketch[:, 0], i) for i in range(z - a)], pa.int64()),
                pa.array([pick(sketch[:, 1], i) for i in range(z - a)], pa.int64()),
                pa.array(map(parities, sets), pa.list_(pa.int64()))], ["id", "n", "set", "keys", "low", "high", "parity"])


def _long_parities(batches):
    """Id, set size, and a parity bitmap with two to four bits for each shingle of the set."""
    for batch in batches:
        texts = encoded(batch.column(1))
        for a, z in chunks(texts):
            hashes, first = shingle_hashes(texts[a:z])
            sets = [np.unique(hashes[i:j]) for i, j in zip(first, first[1:])]
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(a, z - a), pa.array(map(len, sets), pa.int64()),
                pa.array([parities(s, 1 << (max(len(s), 32) * 2 // 64).bit_length()) for s in sets], pa.list_(pa.int64()))], ["id", "n", "bits"])


def _few_differ(one: Column, two: Column) -> Column:
    """Whether the long bitmaps allow the similarity. The longer one is folded: its halves share their classes in the shorter."""
    xor = lambda x, y: x.bitwiseXOR(y)
    words = F.least(F.size(one["bits"]), F.size(two["bits"]))
    short = lambda b: F.when(F.size(b) > words, F.zip_with(F.slice(b, F.lit(1), words), F.slice(b, words + 1, words), xor)).otherwise(b)
    apart = F.aggregate(F.zip_with(short(one["bits"]), short(two["bits"]), xor), F.lit(0), lambda n, x: n + F.bit_count(x))
    return apart * (100 + SIMILARITY_PERCENT) <= (one["n"] + two["n"]) * (100 - SIMILARITY_PERCENT)


def _similar(batches):
    """The pairs whose full shingle sets are similar enough; pairs come grouped by ``b``."""
    last, known = None, None
    shingle_set = lambda text: np.unique(shingle_hashes([text])[0])
    for batch in batches:
        keep = []
        a, b = (batch.column(i).cast("binary") for i in (2, 3))
        for i in range(batch.num_rows):
            text = b[i].as_py() or b""
            if text != last:
                last, known = text, shingle_set(text)
            own = shingle_set(a[i].as_py() or b"")
            common = len(np.intersect1d(own, known, assume_unique=True))
            keep.append(common > 0 and 100 * common >= SIMILARITY_PERCENT * (len(own) + len(known) - common))
        yield pa.RecordBatch.from_arrays([c.filter(pa.array(keep, pa.bool_())) for c in batch.columns[:2]], ["a", "b"])


def confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of the pairs ``a``, ``b`` whose texts link them."""
    one, two = (texts.select(F.col("id").alias(c), F.col("text").alias(f"text_{c}")) for c in "ab")
    rows = pairs.join(one, "a").join(two, "b").select("a", "b", "text_a", "text_b")
    kind = pairs.schema["a"].dataType.simpleString()
    return materialize(pairs.sparkSession, rows.mapInArrow(_similar, f"a {kind}, b {kind}"), "near-links")


def _close(one: str, two: str):
    """Whether set sizes, sketches and parity bitmaps allow the similarity, and how many bits the sketches differ in."""
    field = lambda row, name: F.col(f"{row}.{name}")
    apart = reduce(lambda x, y: x + y, (F.bit_count(field(one, c).bitwiseXOR(field(two, c))) for c in ("low", "high")))
    sizes = F.least(field(one, "n"), field(two, "n")) * 100 >= F.greatest(field(one, "n"), field(two, "n")) * SIMILARITY_PERCENT
    bits = reduce(lambda x, y: x + y, (F.bit_count(field(one, f"p{i}").bitwiseXOR(field(two, f"p{i}"))) for i in range(PARITY_WORDS)))
    few = bits * (100 + SIMILARITY_PERCENT) <= (field(one, "n") + field(two, "n")) * (100 - SIMILARITY_PERCENT)
    return sizes & (apart <= SKETCH_DISTANCE) & few, apart


def group_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the id, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when their sets of five-word shingles (A-Z as a-z) have a
    similarity of 0.75 or more; ``component_id`` is the smallest id that links reach, and
    the document with that id is kept. Texts without words, and rows with a null id, are
    linked with nothing. Rows that share an id count as one document with several texts.

    Equal sets are collapsed first. Then each document is compared with the closest of its
    buckets' central documents, one comparison a document and round however large the
    buckets are; that joins most of every group. What remains are pairs within a bucket
    whose documents are still in different groups. Bitmaps that grow with the sets rule out
    those that differ in too many shingles, and the texts of all others are compared.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    signed = materialize(spark, rows.mapInArrow(
        _sign, f"id {kind}, n bigint, `set` binary, keys array<bigint>, low bigint, high bigint, parity array<bigint>"), "signatures")
    usable = signed.where("n > 0 and id is not null")
    first = materialize(spark, usable.groupBy("set").agg(
        F.min("id").alias("id"), *[F.first(c).alias(c) for c in ("n", "keys", "low", "high", "parity")]), "distinct-sets")
    copies = usable.select("id", "set").join(first.select("set", F.col("id").alias("b")), "set").where("id <> b").select(F.col("id").alias("a"), "b")

    keyed = first.select("id", F.explode("keys").alias("key"))
    buckets = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    shared = materialize(spark, keyed.join(buckets, "key"), "shared-keys")
    texts = materialize(spark, rows.join(shared.select("id").distinct(), "id", "left_semi"), "shared-texts")
    # documents in the middle of a group meet the most others
    traits = materialize(spark, shared.groupBy("id").agg(F.sum("size").alias("met")).join(
        first.select("id", F.struct(
            "n", "low", "high", *[F.get("parity", F.lit(i)).alias(f"p{i}") for i in range(PARITY_WORDS)]).alias("own")), "id"), "traits")

    links = tried = spark.createDataFrame([], f"a {kind}, b {kind}")
    groups = links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    for done in range(CENTRAL_ROUNDS + 1):
        labelled = (shared.select("key", "id").join(groups, "id", "left")
                    .select("key", "id", F.coalesce("component", "id").alias("component")))
        mixed = labelled.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
        open_rows = materialize(spark, labelled.join(mixed.select("key"), "key").join(traits, "id"), "open-keys")
        if done == CENTRAL_ROUNDS or open_rows.isEmpty():
            break
        central = open_rows.groupBy("key").agg(F.max_by(F.struct("id", "own", "component"), F.struct("met", "id")).alias("head"))
        allowed, apart = _close("own", "head.own")
        closest = (open_rows.join(central, "key").where((F.col("component") != F.col("head.component")) & allowed)
                   .select(F.col("id").alias("a"), F.col("head.id").alias("b"), apart.alias("apart"))
                   .join(tried, ["a", "b"], "left_anti").groupBy("a").agg(F.min(F.struct("apart", "b")).alias("best")).select("a", "best.b"))
        closest = materialize(spark, closest, "central-pairs")
        tried, links = tried.union(closest), links.union(confirmed(closest, texts))
        groups = connected_components(links)

    remaining = texts.join(open_rows.select("id").distinct(), "id", "left_semi").select("id", "text")
    long = remaining.mapInArrow(_long_parities, f"id {kind}, n bigint, bits array<bigint>").select("id", F.struct("n", "bits").alias("long"))
    paired = materialize(spark, open_rows.join(long, "id"), "open-bitmaps")
    one, two = paired.alias("one"), paired.alias("two")
    allowed, _ = _close("one.own", "two.own")
    allowed = allowed & _few_differ(F.col("one.long"), F.col("two.long"))
    rest = (one.join(two, (F.col("one.key") == F.col("two.key")) & (F.col("one.component") < F.col("two.component")) & allowed)
            .select(F.col("one.id").alias("a"), F.col("two.id").alias("b")).distinct())
    rest = materialize(spark, rest, "open-pairs")
    if not rest.isEmpty():
        links = links.union(confirmed(rest, texts))
    groups = connected_components(links.union(copies))
    component = F.coalesce("component", "id")
    return signed.select("id", "n").join(groups, "id", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, and which document of each stays."""
    return group_near_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))
