"""Property tests: current-row selection against a brute-force pandas version."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from panelspark.operators.latest import latest_per_key, upsert_latest

KEYS = ["k1", "k2"]
T0 = dt.datetime(2024, 1, 1)

delivery = st.tuples(st.sampled_from(["a", "b", "Ä, &"]), st.integers(0, 2), st.integers(0, 5),
                     st.one_of(st.none(), st.just(float("nan")), st.floats(-5, 5, allow_nan=False)))


def _brute(rows):
    best = {}
    for k1, k2, t, v in rows:
        key = (k1, k2)
        if key not in best or t > best[key][0]:
            best[key] = (t, v)
    return best


def _norm(v):
    return "nan" if isinstance(v, float) and math.isnan(v) else v


def _as_rows(draw_rows):
    # equal (key, time) must carry equal values: a repeated delivery is a copy
    seen, rows = {}, []
    for k1, k2, t, v in draw_rows:
        v = seen.setdefault((k1, k2, t), v)
        rows.append((k1, k2, T0 + dt.timedelta(days=t), v))
    return rows


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(delivery, min_size=1, max_size=30))
def test_latest_matches_brute_force(spark, drawn):
    rows = _as_rows(drawn)
    df = spark.createDataFrame(rows, "k1 string, k2 int, t timestamp, v double")
    got = {(r.k1, r.k2): (r.t, _norm(r.v)) for r in latest_per_key(df, KEYS, "t", ["v"]).collect()}
    want = {k: (t, _norm(v)) for k, (t, v) in _brute(rows).items()}
    assert got == want


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(delivery, min_size=2, max_size=30), st.integers(1, 29))
def test_upsert_in_two_steps_equals_one(spark, drawn, cut):
    rows = _as_rows(drawn)
    cut = min(cut, len(rows) - 1)
    schema = "k1 string, k2 int, t timestamp, v double"
    first = latest_per_key(spark.createDataFrame(rows[:cut], schema), KEYS, "t", ["v"])
    merged = upsert_latest(first, spark.createDataFrame(rows[cut:], schema), KEYS, "t", ["v"])
    once = latest_per_key(spark.createDataFrame(rows, schema), KEYS, "t", ["v"])
    def norm(df):
        return sorted((r.k1, r.k2, r.t, str(_norm(r.v))) for r in df.collect())
    assert norm(merged) == norm(once)


EVENT = dt.date(2022, 11, 30)
day = st.sampled_from([dt.date(2021, 11, 29), dt.date(2021, 11, 30), dt.date(2022, 6, 1),
                       dt.date(2022, 11, 29), EVENT, dt.date(2023, 5, 1), dt.date(2023, 11, 29),
                       dt.date(2023, 11, 30)])
obs = st.tuples(st.sampled_from(["p", "q", "r"]), day,
                st.one_of(st.none(), st.just(0.0), st.floats(-50, 200, allow_nan=False)))


def _brute_change(rows):
    lo, hi = dt.date(2021, 11, 30), dt.date(2023, 11, 30)
    out = {}
    for e in {r[0] for r in rows}:
        vals = [(d, v) for k, d, v in rows if k == e and v is not None and lo <= d < hi]
        pre = [v for d, v in vals if d < EVENT]
        post = [v for d, v in vals if d >= EVENT]
        if not pre:
            continue
        pre_avg = sum(pre) / len(pre)
        post_avg = sum(post) / len(post) if post else None
        pct = (post_avg - pre_avg) / pre_avg * 100 if post_avg is not None and pre_avg != 0 else None
        out[e] = (pre_avg, post_avg, pct)
    return out


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(obs, min_size=1, max_size=25))
def test_pre_post_change_matches_brute_force(spark, rows):
    from panelspark.operators.panel import pre_post_change
    df = spark.createDataFrame(rows, "e string, d date, v double")
    got = {r.e: (r.pre_avg, r.post_avg, r.pct_change) for r in pre_post_change(df, ["e"], "d", "v", EVENT).collect()}
    want = _brute_change(rows)
    assert set(got) == set(want)
    for e, w in want.items():
        for a, b in zip(got[e], w):
            assert (a is None and b is None) or (a is not None and b is not None
                                                 and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9))


values = st.lists(st.one_of(st.none(), st.integers(-5, 5).map(float),
                            st.floats(-3, 3, allow_nan=False)), min_size=1, max_size=30)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values)
def test_histogram_bins_agree_with_reported_edges(spark, vals):
    from panelspark.operators.stats import histogram
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    out = sorted(histogram(df, ["v"], bins=10).collect(), key=lambda r: r.bin)
    xs = [v for v in vals if v is not None]
    if not xs:
        assert out == []
        return
    assert [r.bin for r in out] == list(range(1, 11))
    for r in out:
        inside = [x for x in xs if (x >= r.lower and (x < r.upper or r.bin == 10))
                  or (min(xs) == max(xs) and r.bin == 1)]
        if min(xs) == max(xs):
            inside = xs if r.bin == 1 else []
        assert r["count"] == len(inside)
    assert sum(r["count"] for r in out) == len(xs)
