"""Panel operators on small frames built here: event-day edges, spines, rebasing."""

import datetime as dt

from panelspark.operators.latest import latest_per_key, upsert_latest
from panelspark.operators.panel import base_to_late_change, month_spine, pre_post_change, rebase

D = dt.date


def test_pre_post_edges(spark):
    ev = D(2022, 11, 30)
    rows = [("a", D(2021, 11, 30), 10.0),   # first day of the window: pre
            ("a", D(2021, 11, 29), 999.0),  # before the window
            ("a", ev, 20.0),                # event day: post
            ("a", D(2023, 11, 29), 30.0),   # last day of the window: post
            ("a", D(2023, 11, 30), 999.0),  # after the window
            ("pre_only", D(2022, 1, 1), 5.0),
            ("post_only", D(2023, 1, 1), 5.0),
            ("zero_pre", D(2022, 1, 1), 0.0), ("zero_pre", D(2023, 1, 1), 1.0),
            ("null", D(2022, 1, 1), None)]
    df = spark.createDataFrame(rows, "e string, d date, v double")
    out = {r.e: r for r in pre_post_change(df, ["e"], "d", "v", ev).collect()}
    assert set(out) == {"a", "pre_only", "zero_pre"}
    assert out["a"].pre_avg == 10.0 and out["a"].post_avg == 25.0 and out["a"].pct_change == 150.0
    assert out["pre_only"].post_avg is None and out["pre_only"].pct_change is None
    assert out["zero_pre"].pct_change is None
    strict = {r.e: r for r in pre_post_change(df, ["e"], "d", "v", ev, event_day_is_post=False).collect()}
    assert strict["a"].pre_avg == 15.0


def test_month_spine_includes_empty_months(spark):
    b = spark.createDataFrame([("s", D(2020, 11, 1), D(2021, 2, 1))], "k string, first_month date, last_month date")
    assert [r.month for r in month_spine(b, ["k"]).orderBy("month").collect()] == \
        [D(2020, 11, 1), D(2020, 12, 1), D(2021, 1, 1), D(2021, 2, 1)]


def test_rebase_and_late_change(spark):
    rows = [("a", D(2022, 11, 1), 50.0), ("a", D(2022, 12, 1), 75.0), ("a", D(2026, 3, 1), 60.0),
            ("a", D(2026, 6, 1), 80.0), ("nobase", D(2022, 12, 1), 1.0), ("zero", D(2022, 11, 1), 0.0),
            ("zero", D(2026, 4, 1), 3.0)]
    df = spark.createDataFrame(rows, "e string, m date, v double")
    r = {(x.e, x.m): x.rebased for x in rebase(df, ["e"], "m", "v", D(2022, 11, 1)).collect()}
    assert r[("a", D(2022, 11, 1))] == 100.0 and r[("a", D(2022, 12, 1))] == 150.0
    assert r[("nobase", D(2022, 12, 1))] is None and r[("zero", D(2022, 11, 1))] is None
    c = {x.e: x for x in base_to_late_change(df, ["e"], "m", "v", D(2022, 11, 1), D(2026, 3, 1),
                                             D(2026, 6, 1)).collect()}
    assert c["a"].late == 70.0 and abs(c["a"].change - 40.0) < 1e-12
    assert c["nobase"].change is None and c["zero"].change is None


def test_latest_per_key_is_order_free_and_idempotent(spark):
    t = dt.datetime
    rows = [("k", t(2021, 1, 2), 1.0), ("k", t(2021, 3, 1), None), ("k", t(2021, 2, 1), 5.0),
            ("k", t(2021, 3, 1), None), ("j", t(2021, 1, 1), float("nan"))]
    df = spark.createDataFrame(rows, "k string, p timestamp, v double")
    a = {r.k: (r.v, r.p) for r in latest_per_key(df, ["k"], "p", ["v"]).collect()}
    b = {r.k: (r.v, r.p) for r in latest_per_key(df.repartition(3).orderBy("v"), ["k"], "p", ["v"]).collect()}
    assert str(sorted(a.items())) == str(sorted(b.items())) and a["k"] == (None, t(2021, 3, 1))
    cur = latest_per_key(df, ["k"], "p", ["v"])
    again = upsert_latest(cur, df, ["k"], "p", ["v"])
    assert sorted(map(tuple, again.select("k", "p").collect())) == sorted(map(tuple, cur.select("k", "p").collect()))


def test_stored_monthly_panel_round_trip(spark, sf001, tmp_path):
    from panelspark.plans.postings import posting_monthly_panel
    direct = posting_monthly_panel.compute(spark, sf001)
    stored = posting_monthly_panel(spark, sf001)
    assert stored.columns == direct.columns
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, direct.collect()))


def test_jobs_read_the_stored_current_table(spark, sf001, tmp_path):
    from panelspark.plans import postings as p
    before = sorted(map(tuple, p.posting_pre_post_change(spark, sf001).collect()))
    p.store_current(spark, sf001, str(tmp_path / "cur"), str(tmp_path / "shares"))
    try:
        after = sorted(map(tuple, p.posting_pre_post_change(spark, sf001).collect()))
        plan = p.postings(spark, sf001, "raw").filter("obs_date >= date'2022-01-01'")._jdf \
            .queryExecution().executedPlan().toString()
        assert "PartitionFilters" in plan and "variant" in plan
        shares_now = p.remote_share_monthly_panel(spark, sf001).count()
    finally:
        spark.conf.unset(p.stored_conf("posting_index", sf001))
        spark.conf.unset(p.stored_conf("remote_share", sf001))
    assert [r[:2] for r in after] == [r[:2] for r in before]
    assert all(abs(a[4] - b[4]) < 1e-9 for a, b in zip(after, before) if a[4] is not None)
    assert shares_now == p.remote_share_monthly_panel(spark, sf001).count()
