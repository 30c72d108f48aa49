"""Runs of words that repeat with a period, such as a phrase said over and over.

In a run of period q, every word equals the one q places later. The run is long enough for
some k-gram, and all that follow it in the run, to come back exactly q places later. So
k-grams are seeds: each is paired with its next occurrence in the same text, and a pair is
extended along its lag unless an earlier extension has covered it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.llm.shingles import chunks, encoded

LEAST_WORDS = 6   # words of a run
LEAST_PERIODS = 4  # times that a run holds its period
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def repeated(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Numbers for pairs of numbers, equal for equal pairs; -1 for pairs that occur once or hold a -1."""
    found = np.full(len(first), -1)
    at = np.flatnonzero((first >= 0) & (second >= 0))
    _, number, times = np.unique(first[at] * len(first) + second[at], return_inverse=True, return_counts=True)
    found[at] = np.where(times[number] > 1, number, -1)
    return found


def ahead(numbers: np.ndarray, places: int) -> np.ndarray:
    """What stands so many places later; -1 beyond the end."""
    return np.append(numbers[places:], np.full(min(places, len(numbers)), -1))


def seeds(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each place whose k-gram occurs again, and how far ahead its next occurrence is."""
    at = np.flatnonzero(grams >= 0)
    order = at[np.argsort(grams[at], kind="stable")]
    again = grams[order[1:]] == grams[order[:-1]]
    return order[:-1][again], np.diff(order)[again]


def extend(words: np.ndarray, place: int, lag: int) -> int:
    """The end of the stretch from ``place`` on in which words equal those ``lag`` places later."""
    step = 64
    while place + lag < len(words):
        later = words[place + lag:place + lag + step]
        differ = np.flatnonzero(words[place:place + len(later)] != later)
        if len(differ):
            return place + int(differ[0])
        place, step = place + len(later), 2 * step
    return place


def word_runs(words: np.ndarray, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> Iterator[tuple[int, int, int]]:
    """Start, length and period of every run in numbered words; several texts may follow each other if no two share a number.

    Periods are searched between powers of two. A run of at least three periods q holds a
    k-gram of its least overlap with itself, and k reaches from q on: then no occurrence
    can come before the one q places later, or q would not be the smallest period.
    """
    if least_periods < 3:
        raise ValueError("runs need three periods at least")
    overlap = lambda q: max(least_words - q, (least_periods - 1) * q)  # words of a run that return q places later
    _, number, times = np.unique(words, return_inverse=True, return_counts=True)
    grams, width = np.where(times[number] > 1, number, -1), 1
    for shortest in (1 << n for n in count()):
        k = min(map(overlap, range(shortest, 2 * shortest)))
        while 2 * width <= k:
            grams, width = repeated(grams, ahead(grams, width)), 2 * width
        if not (grams >= 0).any():
            return
        places, lags = seeds(repeated(grams, ahead(grams, k - width)) if k > width else grams)
        own = (lags >= shortest) & (lags < 2 * shortest)
        covered: dict[int, int] = {}  # per lag, how far extensions have come
        for place, lag in sorted(zip(places[own].tolist(), lags[own].tolist())):
            if place + k > covered.get(lag, 0):
                covered[lag] = end = extend(words, place, lag)
                if end - place >= overlap(lag):
                    yield place, end - place + lag, lag


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = LEAST_WORDS,
              least_periods: int = LEAST_PERIODS) -> DataFrame:
    """One row per input row: the id, ``runs`` by start and period, and ``collapsed``, the text without the repetitions.

    A word is a run of characters other than space and 0x09-0x0D. A run of words has the
    smallest period that fits it, holds that period ``least_periods`` times and ``least_words``
    words at least, and goes as far as the period does. ``collapsed`` keeps the first period of
    each run and the words outside, joined by spaces; a word that any run drops is left out.
    Null and empty texts have no runs and collapse to the empty text.
    """
    def find(batches):
        for batch in batches:
            texts = encoded(batch.column(1))
            for a, z in chunks(texts):
                words = [t.split() for t in texts[a:z]]
                first = np.cumsum([0, *map(len, words)])
                number, distinct = pd.factorize(np.array([w for own in words for w in own], object))
                text = np.repeat(np.arange(z - a), np.diff(first))
                runs, dropped = [[] for _ in words], np.zeros(len(number) + 1, np.int64)
                for start, length, period in sorted(word_runs(text * (len(distinct) + 1) + number, least_words, least_periods)):
                    runs[text[start]].append({"start": start - first[text[start]], "length": length, "period": period})
                    dropped[start + period] += 1
                    dropped[start + length] -= 1
                kept = np.cumsum(dropped)[:-1] == 0
                collapsed = [b" ".join(own if keep.all() else [w for w, k in zip(own, keep) if k])
                             for own, keep in zip(words, np.split(kept, first[1:-1]))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, z - a), pa.array(runs, pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))),
                     pa.array(collapsed, pa.binary()).cast(pa.string())], [id_col, "runs", "collapsed"])

    rows = docs.select(id_col, text_col)
    return rows.mapInArrow(find, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, runs {RUNS}, collapsed string")


def longest_runs(docs: DataFrame, **options) -> DataFrame:
    """Per document the number of runs, the longest one (the first of equal length), and digests of all runs and of the collapsed text.

    ``exponent_milli`` is the length in thousandths of the period. Documents without a run have nulls there.
    """
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    longest = F.get(F.array_sort(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("order"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length")))), F.lit(0))
    return (find_runs(docs, **options).withColumn("longest", longest)
            .select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), "longest.start", "longest.length", "longest.period",
                    F.floor(F.col("longest.length") * 1000 / F.col("longest.period")).alias("exponent_milli"),
                    F.sha2(F.array_join(F.transform("runs", line), "").cast("binary"), 256).alias("runs_sha256"),
                    F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256")))
