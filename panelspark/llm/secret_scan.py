"""Secrets in texts: fixed patterns, and strings in a sensitive context that neither
the surrounding text nor a dictionary of identifiers helps to compress."""

from __future__ import annotations

import hashlib
import random
import re
import string
from bisect import bisect_left
from collections import Counter
from functools import lru_cache
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")

#: Words of a sensitive context
CONTEXT = re.compile(r"pass(?:word|wd|phrase)|secret|token|credential|private|auth|bearer|signature|api.?key|access.?key",
                     re.IGNORECASE | re.ASCII)
DELIMITER = re.compile(r"""[\x20:="'>]""")
VALUE = re.compile(r"[A-Za-z0-9+/_.=-]*")
PART = re.compile(r"(?:[A-Za-z0-9+/_.-]+=*)?")  # of a value, up to the next one that an equals sign sets off
SHORTEST = 12  # characters of a value
REACH = 24     # characters between a context word and the delimiter before a value

#: Identifiers and placeholder values that are common in code and settings
IDENTIFIERS = (
    "password passwd passphrase secret token credential private public signature bearer authorization authentication "
    "api_key apiKey access_key secret_key client_id client_secret session_token refresh_token access_token "
    "your_password_here your-api-key changeme example placeholder redacted xxxxxxxxxxxx 000000000000 "
    "configuration environment localhost username database connection settings default undefined required "
    "getPassword setPassword getToken setToken process.env os.environ application development production "
    "0123456789 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ https://www.example.com/index.html")

KINDS = ("assign", "access", "hex", "novel")
SURROUNDING = 2048  # characters of text on either side that a candidate is measured against
NOVELTY = 0.8       # share of a random value's compressed bytes from which a candidate counts as incompressible
ALPHABETS = tuple(map(frozenset, (
    string.digits, string.digits + "ABCDEF", string.digits + "abcdef", string.ascii_uppercase, string.ascii_lowercase,
    string.digits + string.ascii_uppercase, string.digits + string.ascii_lowercase, string.ascii_letters + string.digits + "+/_.=-")))
STRAYS = 0.1        # share of characters, such as a prefix, that may lie outside a value's alphabet
SAMPLE = 4096       # longest random value that is compressed; longer ones need bytes in proportion


class Span(NamedTuple):
    start: int
    kind: int
    end: int


def marginal_bytes(value: str, surroundings: str, identifiers: str = IDENTIFIERS) -> int:
    """Bytes that zstandard needs for a value once it knows the identifiers and the surrounding text."""
    known = zstandard.ZstdCompressionDict((identifiers + "\n" + surroundings).encode("utf-8", "replace"),
                                          dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    size = lambda data: len(zstandard.ZstdCompressor(level=3, dict_data=known, write_content_size=False).compress(data))
    return size(value.encode()) - size(b"")


@lru_cache(maxsize=None)
def sample_bytes(alphabet: int, length: int) -> int:
    """Bytes that zstandard needs for a random value of an alphabet."""
    value = "".join(random.Random(length).choices(sorted(ALPHABETS[alphabet]), k=length))
    compress = zstandard.ZstdCompressor(level=3, write_content_size=False).compress
    return len(compress(value.encode())) - len(compress(b""))


def random_bytes(value: str) -> float:
    """Bytes that zstandard needs for a random value of the same length and alphabet.

    Short values need a byte a character, long ones no more than the entropy of their alphabet.
    """
    counts = Counter(value)
    alphabet = next(i for i, a in enumerate(ALPHABETS)
                    if sum(n for c, n in counts.items() if c not in a) <= STRAYS * len(value) or i == len(ALPHABETS) - 1)
    length = min(len(value), SAMPLE)
    return sample_bytes(alphabet, length) * len(value) / length


def surroundings(text: str, start: int, end: int, reach: int = SURROUNDING) -> str:
    """The text on either side of a value, with all other copies of the value blanked out."""
    value = text[start:end].strip("+/_.=-") or text[start:end]  # a copy may lack the full stop behind it
    wide = reach + len(value)  # so that a copy across the edge is whole
    blank = lambda part: part.replace(value, "\n" * len(value))
    return blank(text[max(0, start - wide):start])[-reach:] + blank(text[end:end + wide])[:reach]


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns that are long enough."""
    spans = [Span(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    spans += [Span(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    return sorted(spans + [Span(m.start(), 2, m.end()) for m in HEX.finditer(text)])


def value_starts(text: str) -> list[int]:
    """Where values may begin: behind each delimiter within reach of a context word, on its line."""
    starts = set()
    for m in CONTEXT.finditer(text):
        until = m.end() + REACH + 1
        line_end = text.find("\n", m.end(), until)
        starts.update(d.end() for d in DELIMITER.finditer(text, m.end(), until if line_end < 0 else line_end))
    return sorted(starts)


def novel_spans(text: str, known: list[Span], identifiers: str = IDENTIFIERS, surrounding: int = SURROUNDING,
                novelty: float = NOVELTY) -> list[Span]:
    """Incompressible values in a sensitive context that no known span overlaps.

    Where a value as a whole is none, the parts behind its equals signs are measured too.
    """
    covered = sorted((s.start, s.end) for s in known)
    furthest = list(accumulate((end for _, end in covered), max, initial=0))  # where the first known spans reach to

    def is_novel(start: int, end: int) -> bool:
        if end - start < SHORTEST or furthest[bisect_left(covered, (end,))] > start:
            return False
        value = text[start:end]
        return marginal_bytes(value, surroundings(text, start, end, surrounding), identifiers) >= novelty * random_bytes(value)

    spans, value_end, found = [], 0, 0
    for start in value_starts(text):
        if start < found:
            continue
        ends = [PART.match(text, start).end()]
        if start >= value_end:
            value_end = VALUE.match(text, start).end()
            ends = sorted({value_end, *ends}, reverse=True)
        end = next((e for e in ends if is_novel(start, e)), None)
        if end is not None:
            spans.append(Span(start, 3, end))
            found = end
    return spans


def scan(text: str | None, **options) -> list[Span]:
    """All spans of a text, by start and kind; null has none."""
    base = pattern_spans(text or "")
    return sorted(base + novel_spans(text or "", base, **options))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """One row per input row: the id and ``secrets``, an array of (kind, start, end).

    Positions count code points, the end is exclusive. Null and empty texts have no
    secrets. ``options`` go to :func:`novel_spans`.
    """
    def find(batches):
        for batch in batches:
            texts = batch.column(1).to_pylist()
            rows = [[{"kind": KINDS[s.kind], "start": s.start, "end": s.end} for s in scan(t, **options)] for t in texts]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, kind)], [id_col, "secrets"])

    rows = docs.select(id_col, text_col)
    found = "array<struct<kind: string, start: bigint, end: bigint>>"
    return rows.mapInArrow(find, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, secrets {found}")


def joined_spans(spans: list[dict]) -> str:
    """kind:start:end of each span, comma-joined."""
    return ",".join(f"{s['kind']}:{s['start']}:{s['end']}" for s in spans)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets per document: counts of each fixed pattern, a digest of their spans, and all spans."""
    def report(batches):
        for batch in batches:
            found = batch.column(1).to_pylist()
            base = [[s for s in spans if s["kind"] != "novel"] for spans in found]
            counts = [pa.array([sum(s["kind"] == k for s in spans) for spans in base], pa.int64()) for k in KINDS[:3]]
            digests = [hashlib.sha256(joined_spans(spans).encode()).hexdigest() for spans in base]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *counts, pa.array(digests, pa.string()), pa.array(map(joined_spans, found), pa.string())],
                ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    found = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.mapInArrow(report, "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, "
                                    "base_sha256 string, spans string")
