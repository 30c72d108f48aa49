"""Periodic runs against a search of every period at every place. All texts are made up for the tests."""

import hashlib
import random

import numpy as np
from hypothesis import given, settings, strategies as st

from panelspark.llm.periodic_runs import find_runs, longest_runs, word_runs


def every_run(words, least_words=6, least_periods=4):
    found = set()
    for q in range(1, len(words) // least_periods + 1):
        place = 0
        while place + q < len(words):
            start = place
            while place + q < len(words) and words[place] == words[place + q]:
                place += 1
            run = words[start:place + q]
            long = place > start and len(run) >= max(least_words, least_periods * q)
            if long and not any(run[d:] == run[:-d] for d in range(1, q)):
                found.add((start, len(run), q))
            place += place == start
    return found


def looping(rng):
    words = []
    for _ in range(rng.randint(0, 3)):
        phrase = [rng.randrange(3) for _ in range(rng.randint(1, 9))] * rng.randint(1, 3) + [rng.randrange(4)]
        words += (phrase * 9)[:rng.randint(1, 9 * len(phrase))]
    return words


@settings(max_examples=150, deadline=None)
@given(st.randoms(use_true_random=False))
def test_all_runs_are_found_once(rng):
    words = looping(rng)
    for least_words, least_periods in ((6, 4), (2, 3), (20, 5)):
        found = list(word_runs(np.array(words, np.int64), least_words, least_periods))
        assert len(found) == len(set(found)) and set(found) == every_run(words, least_words, least_periods)


def test_runs_of_documents(spark):
    rng = random.Random(3)
    texts = [None, "", " \t ", "no no no no no", "No no no no no no no", "é é é é é é", "so it goes on " * 30_000, "so it goes on " * 30_000]
    texts += [" ".join("abcd"[w] for w in looping(rng)) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, runs bigint, collapsed string")
    got = {r["doc_id"]: r for r in find_runs(docs).collect()}
    summary = {r["doc_id"]: r for r in longest_runs(docs).collect()}
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = sorted(every_run(words), key=lambda r: (r[0], r[2])) if len(words) < 1000 else [(0, 120_000, 4)]
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert [tuple(r) for r in got[i]["runs"]] == runs
        assert got[i]["collapsed"] == " ".join(w for k, w in enumerate(words) if k not in dropped)
        start, length, period = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3)
        lines = "".join(f"{a},{b},{c}\n" for a, b, c in runs)
        assert tuple(summary[i])[1:] == (
            len(runs), start, length, period, length and 1000 * length // period,
            hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(got[i]["collapsed"].encode()).hexdigest())
    assert find_runs(docs.limit(0)).count() == 0
