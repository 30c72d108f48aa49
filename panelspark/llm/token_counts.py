"""How many tokens whole texts have, by byte-pair merges over many words at once.

The distinct words of a few megabytes of text lie one after another in NumPy arrays. Each
round merges, in every word, all places of the pair that the tokenizer learnt first; words
without a known pair are complete. Only the number of symbols left is kept.
"""

from __future__ import annotations

import hashlib
import json
import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.shingles import chunks, encoded

PLAIN = re.compile(r"([A-Za-z]*)([!-/:-@\[-`{-~]*)")  # ASCII letters, then signs
CONTEXT_TOKENS = 2048  # tokens that fit into one training sequence
NO_PAIR = np.iinfo(np.int64).max


class TokenCounter:
    """Counts tokens as a byte-level BPE tokenizer would give them, special tokens in the text included."""

    HELD_BYTES = 64 << 20  # words whose counts are remembered

    def __init__(self, definition: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        settings = json.loads(self.tokenizer.to_str())
        model = settings["model"]
        if model["type"] != "BPE" or model.get("byte_fallback") or model.get("ignore_merges") or model.get("continuing_subword_prefix"):
            raise ValueError("only byte-level BPE tokenizers can be counted")
        number, suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        merges = np.array([(number[a], number[b], number[(a.removesuffix(suffix) if suffix else a) + b]) for a, b in model["merges"]], np.int64)
        if len(np.unique(merges[:, 2])) < len(merges):
            raise ValueError("a token with two merges would need its places merged one by one")
        self.size = max(number.values()) + 1
        pairs = merges[:, 0] * self.size + merges[:, 1]
        self.order, self.result = np.argsort(pairs), merges[:, 2]
        self.pairs = pairs[self.order]
        letters = [c for c in number if len(c) == 1]
        self.inner, self.final = np.zeros((2, max(map(ord, letters)) + 1), np.int64)
        for c in letters:
            self.inner[ord(c)], self.final[ord(c)] = number[c], number[c + suffix]
        special = [re.escape(t["content"]) for t in settings["added_tokens"]]
        self.special = re.compile(f"({'|'.join(special)})" if special else "(?!)()")
        self.plain = False
        self.by_word = self.pieces("a \n\tb") == self.pieces("a") + self.pieces("b")  # white space never makes a token
        # letters and the signs behind them are two pieces, and no special token looks like that
        self.plain = self.pieces("aB.,") == ["ab", ".,"] and not any(PLAIN.fullmatch(t["content"]) for t in settings["added_tokens"])
        self.forget()

    def forget(self) -> None:
        self.known, self.held = {}, 0

    def pieces(self, text: str) -> list[str]:
        """What the merges work on, each piece by itself; a special token is an empty piece."""
        if self.plain and (match := PLAIN.fullmatch(text)):
            return [p for p in (match[1].lower(), match[2]) if p]
        found = []
        for i, part in enumerate(self.special.split(text)):
            if i % 2:
                found.append("")
            elif part:
                part = self.tokenizer.normalizer.normalize_str(part) if self.tokenizer.normalizer else part
                found += [p for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(part)]
        return found

    def _ranks(self, symbols: np.ndarray, owner: np.ndarray, at: np.ndarray) -> np.ndarray:
        """When the pairs that begin at these places were learnt."""
        pair = symbols[at] * self.size + symbols[at + 1]
        found = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[found] == pair) & (owner[at] == owner[at + 1]), self.order[found], NO_PAIR)

    def symbols_left(self, pieces: list[str]) -> np.ndarray:
        """Number of tokens of each piece.

        A merge makes only pairs that were learnt later, so all places of a piece's first pair go in one round.
        """
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        left = np.maximum(lengths, 1)
        code = np.frombuffer("".join(pieces).encode("utf-32-le"), "<u4")
        symbols, ends = self.inner[code], (np.cumsum(lengths) - 1)[lengths > 0]
        symbols[ends] = self.final[code[ends]]
        # a last place that belongs to no piece ends the final pair
        symbols, owner = np.append(symbols, 0), np.append(np.repeat(np.arange(len(pieces)), lengths), -1)
        rank = np.append(self._ranks(symbols, owner, np.arange(len(code))), NO_PAIR)
        while True:
            starts = np.flatnonzero(np.diff(owner, prepend=-2))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(starts, append=len(owner)))
            keep = lowest < NO_PAIR
            at = np.flatnonzero(keep & (rank == lowest))
            if not len(at):
                return left
            run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, at, 0))
            at = at[(at - run) % 2 == 0]  # in aaa, the second pair has lost its first letter
            np.subtract.at(left, owner[at], 1)
            symbols[at] = self.result[rank[at]]
            keep[at + 1], keep[-1] = False, True
            moved = np.cumsum(keep)[at] - 1
            symbols, owner, rank = symbols[keep], owner[keep], rank[keep]
            near = np.concatenate([moved, moved - 1])
            rank[near] = self._ranks(symbols, owner, near)

    def count(self, texts: list[bytes]) -> list[int]:
        """Number of tokens of each text. Distinct words are merged once and remembered."""
        words = [t.split() if self.by_word else self.pieces(t.decode("utf-8", "replace")) for t in texts]
        new = list(set().union(*words) - self.known.keys())
        pieces = [self.pieces(w.decode("utf-8", "replace")) for w in new] if self.by_word else [[w] for w in new]
        until = np.cumsum([0, *map(len, pieces)])
        total = np.append(0, np.cumsum(self.symbols_left([p for own in pieces for p in own])))
        self.known.update(zip(new, np.diff(total[until]).tolist()))
        counts = [sum(map(self.known.__getitem__, own)) for own in words]
        self.held += sum(map(len, new))
        if self.held > self.HELD_BYTES:
            self.forget()
        return counts


_COUNTERS: dict[str, TokenCounter] = {}


def counter(definition: str) -> TokenCounter:
    """The counter of a tokenizer definition, kept while the Python process lives."""
    key = hashlib.sha256(definition.encode()).hexdigest()
    if key not in _COUNTERS:
        _COUNTERS.clear()
        _COUNTERS[key] = TokenCounter(definition)
    return _COUNTERS[key]


def count_tokens(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the id, ``n_bytes`` of the text in UTF-8 and ``n_tokens``.

    ``tokenizer`` is the path of a tokenizer file, read on the driver. Null texts count as
    empty and have no tokens; rows that repeat an id, or have none, each keep their own row.
    """
    with open(tokenizer, encoding="utf-8") as f:
        definition = f.read()

    def count(batches):
        for batch in batches:
            texts = encoded(batch.column(1))
            found = [n for a, z in chunks(texts) for n in counter(definition).count(texts[a:z])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, texts), pa.int64()), pa.array(found, pa.int64())], [id_col, "n_bytes", "n_tokens"])

    rows = docs.select(id_col, text_col)
    return rows.mapInArrow(count, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, n_bytes bigint, n_tokens bigint")


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it is too long for one training sequence."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counts = count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
