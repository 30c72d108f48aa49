"""Token ids of documents in binary files of compressed byte planes.

A file holds blocks of up to 65,536 ids. The little-endian 32-bit ids of a block are
transposed into four planes (first all lowest bytes, last all highest), and each plane
is compressed with zstandard: the upper planes are almost constant. After the blocks
come the end offsets of all planes as 64-bit integers and the documents (id and number
of ids) as an Arrow stream, then the sizes of these two parts and the mark ``TOKPLANE``.
"""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from panelspark.llm.shingles import chunks, encoded, hash_runs, split_words
from panelspark.llm.storage import committed, open_root
from panelspark.session import fresh_dir, materialize

BLOCK_IDS = 1 << 16
PLANES = 4
MARK = b"TOKPLANE"
END_ID = 1
PLAIN = re.compile("[a-z]+").fullmatch
LETTER, SIGN = 1, 2
#: A-Z with a combining mark (U+0300 to U+036F) behind it, directly or after other characters beyond ASCII
MARKED_CAPITAL = re.compile(rb"[A-Z][\x80-\xff]*?(?:\xcc|\xcd[\x80-\xaf])").search
_KIND = np.zeros(256, np.uint8)
_KIND[list(b"abcdefghijklmnopqrstuvwxyz")] = LETTER
_KIND[list(b".,;:!?$%&*#@+=/()")] = SIGN


def needs_whole(text: bytes) -> bool:
    """Whether a text may hold special tokens, or capitals that form one letter with a mark only once lower-cased."""
    return b"<|" in text or (b"\xcc" in text or b"\xcd" in text) and MARKED_CAPITAL(text) is not None


class WordEncoder:
    """Encodes texts with a tokenizer that ignores letter case and the kind and amount of
    white space, so that each distinct word goes through the tokenizer once.

    Words of plain letters go straight to the tokenizer's model, which gets exactly them after
    normalising and splitting. Words are known by a 64-bit hash. Signs
    such as full stops after a letter begin a word of their own, as such tokenizers split
    them off too. Texts that may hold special tokens (``<|``) are encoded whole, and so are
    those with a combining mark after A-Z: tokenizers may compose letters before they lower-case
    them, and J with a caron is one letter only in lower case.
    """

    MOST_WORDS = 3_000_000

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        self.forget()

    def forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.begins, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.pool = np.zeros(0, np.uint32)

    def _whole(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        plain = [PLAIN(w) is not None for w in words]
        others = iter(self._whole([w for w, p in zip(words, plain) if not p]))
        tokenize = self.tokenizer.model.tokenize
        found = [[t.id for t in tokenize(w)] if p else next(others) for w, p in zip(words, plain)]
        counts = np.fromiter(map(len, found), np.int64, len(found))
        begins = len(self.pool) + np.cumsum(counts) - counts
        self.pool = np.concatenate([self.pool, np.array([i for ids in found for i in ids], np.uint32)])
        at = np.searchsorted(self.keys, keys)
        self.keys, self.begins, self.counts = (
            np.insert(old, at, new) for old, new in ((self.keys, keys), (self.begins, begins), (self.counts, counts)))

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in order, and how many each text has."""
        special = [i for i, t in enumerate(texts) if needs_whole(t)]
        if special:
            plain = list(texts)
            for i in special:
                plain[i] = b""
            ids, counts = self.encode(plain)
            parts = np.split(ids, np.cumsum(counts)[:-1])
            for i, own in zip(special, self._whole([texts[i].decode() for i in special])):
                parts[i] = np.array(own, np.uint32)
            return np.concatenate(parts), np.fromiter(map(len, parts), np.int64, len(parts))
        data, solid, starts, ends, first = split_words(texts)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        kind = _KIND[data]
        marks = np.flatnonzero((kind[:-1] == LETTER) & (kind[1:] == SIGN)) + 1  # where signs follow a letter
        word = np.searchsorted(starts, marks) - 1
        first = first + np.searchsorted(word, first)
        starts, ends = np.insert(starts, word + 1, marks), np.insert(ends, word, marks)
        which, keys = pd.factorize(hash_runs(solid, ends - starts))
        order = np.argsort(keys)
        rank = np.empty(len(keys), np.int64)
        rank[order] = np.arange(len(keys))
        keys, which = keys[order], rank[which]
        where = np.zeros(len(keys), np.int64)
        where[which] = np.arange(len(which))
        if len(self.keys) > self.MOST_WORDS:
            self.forget()
        at = np.searchsorted(self.keys, keys)
        new = np.flatnonzero(np.append(self.keys, np.uint64(0))[at] != keys) if len(self.keys) else np.arange(len(keys))
        if len(new):
            raw = data.tobytes()
            self._learn(keys[new], [raw[starts[i]:ends[i]].decode() for i in where[new]])
            at = np.searchsorted(self.keys, keys)
        entry = at[which]
        counts = self.counts[entry]
        until = np.cumsum(counts)
        places = np.repeat(self.begins[entry] - until + counts, counts) + np.arange(until[-1])
        return self.pool[places], np.diff(np.concatenate([[0], until])[first])


_ENCODERS: dict[str, WordEncoder] = {}


def encoder(definition: str) -> WordEncoder:
    """The encoder of a tokenizer definition, kept while the Python process lives."""
    key = hashlib.sha256(definition.encode()).hexdigest()
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = WordEncoder(definition)
    return _ENCODERS[key]


class TokenWriter:
    """Writes ids in blocks to a stream; memory holds one block and the list of documents."""

    def __init__(self, out):
        self.out, self.size, self.planes, self.held, self.pending = out, 0, [], 0, []
        self.compressor = zstandard.ZstdCompressor(level=3)
        self.documents: list[pa.RecordBatch] = []
        self.ids = 0

    def _put(self, data: bytes) -> None:
        self.out.write(data)
        self.size += len(data)

    def _block(self, ids: np.ndarray) -> None:
        planes = ids.astype("<u4").view(np.uint8).reshape(-1, PLANES).T
        for plane in planes:
            self._put(self.compressor.compress(plane.tobytes()))
            self.planes.append(self.size)

    def add(self, doc_ids: pa.Array, ids: np.ndarray, counts: np.ndarray) -> None:
        """Append documents: their ids one after another, and how many each has."""
        self.documents.append(pa.RecordBatch.from_arrays([doc_ids, pa.array(counts, pa.int64())], ["id", "count"]))
        self.ids += len(ids)
        self.pending.append(ids)
        self.held += len(ids)
        if self.held >= BLOCK_IDS:
            joined = np.concatenate(self.pending)
            whole = len(joined) // BLOCK_IDS * BLOCK_IDS
            for i in range(0, whole, BLOCK_IDS):
                self._block(joined[i:i + BLOCK_IDS])
            self.pending, self.held = [joined[whole:]], len(joined) - whole

    def close(self) -> None:
        if self.held:
            self._block(np.concatenate(self.pending))
        index = np.array(self.planes, "<i8").tobytes()
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, self.documents[0].schema) as stream:
            for batch in self.documents:
                stream.write_batch(batch)
        documents = sink.getvalue().to_pybytes()
        self._put(index + documents + np.array([len(index), len(documents)], "<i8").tobytes() + MARK)


class TokenReader:
    """Reads a token file from a seekable stream; any range of ids loads only its blocks."""

    def __init__(self, source):
        self.source = source
        size = source.size()
        tail = source.read_at(24, size - 24)
        if tail[16:] != MARK:
            raise ValueError("not a token file")
        index, documents = np.frombuffer(tail[:16], "<i8")
        parts = source.read_at(int(index + documents), int(size - 24 - index - documents))
        self.planes = np.concatenate([[0], np.frombuffer(parts[:index], "<i8")])
        self.documents = pa.ipc.open_stream(parts[index:]).read_all()

    def blocks(self, first: int = 0, until: int | None = None) -> Iterator[np.ndarray]:
        """The ids of the blocks with these numbers."""
        zstd = zstandard.ZstdDecompressor()
        for b in range(first, (len(self.planes) - 1) // PLANES if until is None else until):
            ends = self.planes[b * PLANES:(b + 1) * PLANES + 1]
            data = self.source.read_at(int(ends[-1] - ends[0]), int(ends[0]))
            planes = [np.frombuffer(zstd.decompress(data[a - ends[0]:z - ends[0]]), np.uint8) for a, z in zip(ends, ends[1:])]
            yield np.ascontiguousarray(np.stack(planes, axis=1)).view("<u4").ravel()

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Ids from one position up to another."""
        first = start // BLOCK_IDS
        found = [np.zeros(0, "<u4"), *self.blocks(first, -(-stop // BLOCK_IDS) if stop > start else first)]
        return np.concatenate(found)[start - first * BLOCK_IDS:stop - first * BLOCK_IDS]

    def texts(self) -> Iterator[tuple[object, np.ndarray]]:
        """Every document's id and token ids, with one document and one block in memory."""
        rest, blocks = np.zeros(0, "<u4"), self.blocks()
        for batch in self.documents.to_batches():
            for doc_id, count in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                held, parts = len(rest), [rest]
                while held < count:
                    parts.append(next(blocks))
                    held += len(parts[-1])
                rest = np.concatenate(parts) if len(parts) > 1 else rest
                yield doc_id, rest[:count]
                rest = rest[count:]


def write_tokens(docs: DataFrame, tokenizer: str, folder: str | None = None, id_col: str = "doc_id",
                 text_col: str = "text", end_id: int = END_ID) -> DataFrame:
    """Encode every text, append ``end_id`` and write all ids in ascending order of the documents' ids.

    Returns the manifest, one row per file: ``part`` (files in this order hold the ids in
    order), ``path``, ``start`` (ids in the files before), ``n_documents`` and ``n_tokens``.
    ``tokenizer`` is the path of a tokenizer file, read on the driver. Null ids come first,
    null texts count as empty, rows that repeat an id stand side by side. Each range
    partition makes one file, which gets its name when complete; without documents there
    are no files.
    """
    spark = docs.sparkSession
    with open(tokenizer, encoding="utf-8") as f:
        definition = f.read()
    root = folder or fresh_dir(spark, "tokens")

    def write(batches):
        store, base = open_root(root)
        rows = (pa.Table.from_batches([b]) for b in batches if b.num_rows)
        head = next(rows, None)
        if head is None:
            return
        part = TaskContext.get().partitionId()
        name = f"tokens-{part:06d}.bin"
        words, n = encoder(definition), 0
        with committed(store, base, name) as out:
            writer = TokenWriter(out)
            for table in (t for group in ([head], rows) for t in group):
                texts = encoded(table.column(1).combine_chunks())
                for a, z in chunks(texts):
                    ids, counts = words.encode(texts[a:z])
                    ids = np.insert(ids, np.cumsum(counts), end_id)
                    writer.add(table.column(0).combine_chunks().slice(a, z - a), ids, counts + 1)
                n += table.num_rows
            writer.close()
        yield pa.RecordBatch.from_pydict({"part": [part], "path": [f"{root}/{name}"], "n_documents": [n], "n_tokens": [writer.ids]})

    ordered = docs.select(id_col, text_col).repartitionByRange(id_col).sortWithinPartitions(id_col, text_col)
    files = materialize(spark, ordered.mapInArrow(write, "part bigint, path string, n_documents bigint, n_tokens bigint"), "token-manifest")
    rows, start = [], 0
    for r in sorted(files.collect()):  # one row per partition
        rows.append((r["part"], r["path"], start, r["n_documents"], r["n_tokens"]))
        start += r["n_tokens"]
    return spark.createDataFrame(rows, "part bigint, path string, start bigint, n_documents bigint, n_tokens bigint")


def read_tokens(manifest: DataFrame, id_type: str = "bigint") -> DataFrame:
    """One row per document from its files: ``doc_id``, ``start`` (ids before it), ``n_tokens``,
    ``ids_crc32`` (of the ids as little-endian 32-bit integers)."""
    def read(batches):
        for batch in batches:
            for row in batch.to_pylist():
                store, path = open_root(row["path"])
                with store.open_input_file(path) as source:
                    reader, start, rows = TokenReader(source), row["start"], []
                    for doc_id, ids in reader.texts():
                        rows.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
                        start += len(ids)
                    columns = zip(*rows)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(next(columns), reader.documents.schema.field(0).type), *(pa.array(c, pa.int64()) for c in columns)],
                        ["doc_id", "start", "n_tokens", "ids_crc32"])

    return manifest.select("path", "start").mapInArrow(read, f"doc_id {id_type}, start bigint, n_tokens bigint, ids_crc32 bigint")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Position, number and checksum of every document's token ids, read back from the files."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return read_tokens(write_tokens(docs, path), docs.schema["doc_id"].dataType.simpleString())
