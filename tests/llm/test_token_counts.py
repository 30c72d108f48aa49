"""Token counts against the tokenizers library. All texts are made up for the tests."""

import os
import random

import pytest

from panelspark.llm.token_counts import TokenCounter, count_tokens

PIECES = ["a", "Word", "é", "don't", "'s", "$$$", "%", ".", ",,", "!?", "≠", "J̌", "1", "23", "_", "-", "#", "<", "|>", "(x)", "/",
          " ", "\n", " ", "\x85", "\x1c", "日本", "<|endoftext|>", "<|startoftext|>", "<|EndOfText|>", "Σ", "İ", "aaaa", "​"]


def library(name):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    tokenizer = Tokenizer.from_file(path)
    return path, lambda texts: [len(e.ids) for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_counts_equal_the_library(name):
    path, want = library(name)
    rng = random.Random(5)
    texts = ["".join(rng.choices(PIECES, k=rng.randint(0, 60))) for _ in range(3000)]
    texts += ["a" * 5000, "a" * 5001, "ab" * 3000, "".join(rng.choices("abcdefghij", k=5000)), ""]
    with open(path, encoding="utf-8") as f:
        counter = TokenCounter(f.read())
    counter.HELD_BYTES = 1000  # what it remembers is dropped again and again
    assert [n for i in range(0, len(texts), 100) for n in counter.count([t.encode() for t in texts[i:i + 100]])] == want(texts)


def test_every_row_has_a_count(spark):
    path, want = library("word_bpe_49k.json")
    texts = [None, "", " \n", "one two", "one two", "Éa <|endoftext|> " * 20_000]
    rows = [(i if i != 3 else None, t, 7, 8) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_tokens bigint, n_bytes bigint")
    got = sorted(map(tuple, count_tokens(docs, path).collect()), key=str)
    assert got == sorted(((i, len((t or "").encode()), want([t or ""])[0]) for i, t, *_ in rows), key=str)
    assert count_tokens(docs.limit(0), path).count() == 0
