"""Streaming and daily refresh end in the same tables as one batch run."""

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from panelspark.plans.deliveries import posting_delivery_ingest
from panelspark.functions.columns import utc_date
from panelspark.plans.deliveries import POSTING_KEY, SHARE_KEY, current_postings, current_shares
from panelspark.plans.postings import SERIES
from panelspark.operators.panel import monthly_panel
from panelspark.sources.tables import SCHEMAS, read_table
from panelspark.streaming import deliveries as st


def _split(src: str, table: str, parts: int) -> tuple[str, list]:
    """A table's rows cut into several batches in delivery order, to be released
    as files of a stream folder one after another."""
    t = pq.read_table(os.path.join(src, f"{table}.parquet")).to_pandas().sort_values("published_at")
    out = tempfile.mkdtemp(prefix="stream-src-")
    size = -(-len(t) // parts)
    return out, [(f"part-{i:03d}.parquet", t.iloc[i * size:(i + 1) * size]) for i in range(parts)]


def _release(folder: str, batches: list) -> None:
    for name, frame in batches:
        frame.to_parquet(os.path.join(folder, name), index=False)


def _fmt(x):
    # means summed in a different order may differ in the last bits
    return f"{x:.10g}" if isinstance(x, float) else str(x)


def _rows(df, cols):
    return sorted(tuple(_fmt(x) for x in r) for r in df.select(*cols).collect())


def test_posting_stream_resumes_and_matches_batch(spark, data_root):
    odd = os.path.join(data_root, "odd")
    src, names = _split(odd, "posting_index", 4)
    state = tempfile.mkdtemp(prefix="stream-state-")
    _release(src, names[:2])
    st.run_posting_stream(spark, src, state, glob="part-*.parquet")
    _release(src, names[2:])                       # restart after a stop
    paths = st.run_posting_stream(spark, src, state, glob="part-*.parquet")
    st.run_posting_stream(spark, src, state, glob="part-*.parquet")   # nothing new: no change
    raw = read_table(spark, odd, "posting_index")
    cols = POSTING_KEY + ["value", "published_at"]
    assert _rows(st.read_current(spark, paths["days"], POSTING_KEY), cols) == _rows(current_postings(raw), cols)
    want = monthly_panel(current_postings(raw), SERIES + ["variant"], "obs_date", "value")
    mcols = st.MONTH_KEY + ["value", "n_days"]
    got = st.read_monthly(spark, paths["months"])
    assert _rows(got, mcols) == _rows(want.select(*mcols), mcols)


def test_share_stream_matches_batch(spark, data_root):
    odd = os.path.join(data_root, "odd")
    src, names = _split(odd, "remote_share", 3)
    _release(src, names)
    paths = st.run_share_stream(spark, src, tempfile.mkdtemp(prefix="stream-state-"), files_per_batch=1,
                                glob="part-*.parquet")
    cols = SHARE_KEY + ["value", "published_at"]
    want = current_shares(read_table(spark, odd, "remote_share"))
    assert _rows(st.read_current(spark, paths["days"], SHARE_KEY), cols) == _rows(want, cols)


def test_daily_refresh_in_order_equals_full_run(spark):
    t = dt.datetime
    # made-up deliveries: a revision, a late row, an exact repeat and a value that turns NULL
    rows = [("S", "R", "raw", dt.date(2024, 1, 30), 10.0, t(2024, 1, 31, 5)),
            ("S", "R", "raw", dt.date(2024, 1, 31), 20.0, t(2024, 2, 1, 6)),
            ("S", "R", "raw", dt.date(2024, 1, 31), 20.0, t(2024, 2, 1, 6)),
            ("S", "R", "raw", dt.date(2024, 2, 1), 30.0, t(2024, 2, 2, 7)),
            ("S", "R", "raw", dt.date(2024, 1, 30), 12.0, t(2024, 2, 2, 9)),
            ("S", "R", "sa", dt.date(2023, 12, 5), 7.0, t(2024, 2, 2, 23)),
            ("S", "R", "sa", dt.date(2023, 12, 5), None, t(2024, 2, 3, 1))]
    deliveries = spark.createDataFrame(rows, SCHEMAS["posting_index"])
    store = tempfile.mkdtemp(prefix="refresh-")
    days = sorted(r[0] for r in deliveries.select(utc_date("published_at")).distinct().collect())
    for d in days:
        st.apply_daily_refresh(spark, deliveries, d, store)
    st.apply_daily_refresh(spark, deliveries, days[1], store)    # a rerun of a day
    for d in days[2:]:
        st.apply_daily_refresh(spark, deliveries, d, store)
    got = st.read_refreshed_months(spark, store)
    want = monthly_panel(current_postings(deliveries), SERIES + ["variant"], "obs_date", "value")
    cols = st.MONTH_KEY + ["value", "n_days"]
    assert _rows(got, cols) == _rows(want.select(*cols), cols)
    assert not [r for r in got.collect() if r.variant == "sa"]   # the month that became empty is gone


def test_refresh_of_last_day_from_loaded_store(spark, data_root):
    odd = os.path.join(data_root, "odd")
    deliveries = read_table(spark, odd, "posting_index")
    day = st.last_delivery_day(deliveries)
    got = st.posting_daily_refresh(spark, odd, day)
    cur = current_postings(deliveries)
    want = monthly_panel(cur, SERIES + ["variant"], "obs_date", "value")
    cols = st.MONTH_KEY + ["value", "n_days"]
    touched = {tuple(str(x) for x in r) for r in got.select(*st.MONTH_KEY).collect()}
    assert touched
    assert _rows(got, cols) == [r for r in _rows(want.select(*cols), cols) if r[:4] in touched]


def test_compacted_changelog_reads_the_same(spark, data_root):
    odd = os.path.join(data_root, "odd")
    src, names = _split(odd, "posting_index", 2)
    _release(src, names)
    paths = st.run_posting_stream(spark, src, tempfile.mkdtemp(prefix="stream-state-"),
                                  glob="part-*.parquet", monthly=False)
    out = tempfile.mkdtemp(prefix="compact-") + "/days"
    st.compact_changelog(spark, paths["days"], POSTING_KEY, out, batch_id=10)
    cols = POSTING_KEY + ["value", "published_at"]
    assert _rows(st.read_current(spark, out, POSTING_KEY), cols) == \
        _rows(st.read_current(spark, paths["days"], POSTING_KEY), cols)


def test_stream_reads_a_table_stored_as_a_folder(spark, sf001, tmp_path):
    table = spark.read.parquet(f"{sf001}/posting_index.parquet").limit(3000)
    table.repartition(3).write.parquet(str(tmp_path / "posting_index.parquet"))
    got = st.posting_stream_current(spark, str(tmp_path))
    want = posting_delivery_ingest(spark, str(tmp_path))
    columns = ["sector_name", "region", "variant", "obs_date", "value"]
    assert sorted(map(str, got.select(columns).collect())) == sorted(map(str, want.select(columns).collect()))


def test_rerun_of_an_earlier_day_and_skipped_days(spark, tmp_path):
    at = lambda day: dt.datetime(2024, 2, day, 6, tzinfo=dt.timezone.utc)
    rows = [("A", "R", "raw", dt.date(2024, 1, 5), value, at(day)) for day, value in [(1, 10.0), (2, 20.0), (4, 50.0)]]
    deliveries = spark.createDataFrame(rows, "sector_name string, region string, variant string, obs_date date, "
                                             "value double, published_at timestamp")
    refresh = lambda day: [r["value"] for r in st.apply_daily_refresh(spark, deliveries, dt.date(2024, 2, day), str(tmp_path / "s")).collect()]
    assert refresh(1) == [10.0]
    assert refresh(4) == [50.0]    # the skipped second day is merged on the way
    assert refresh(1) == [10.0] and refresh(2) == [20.0]
    assert st.last_stored_day(spark, str(tmp_path / "s")) == dt.date(2024, 2, 4)
    assert [r["value"] for r in st.read_refreshed_months(spark, str(tmp_path / "s")).collect()] == [50.0]


@pytest.mark.parametrize("stop", [dt.datetime(2023, 6, 1), dt.datetime(2000, 1, 1), dt.datetime(2100, 1, 1)])
def test_restarted_stream_equals_one_batch(spark, sf001, stop):
    rows = st.posting_stream_restart(spark, sf001, stop)
    raw = read_table(spark, sf001, "posting_index")
    want = current_postings(raw).join(raw.groupBy(*POSTING_KEY).agg(
        F.count_distinct("published_at").alias("n_versions"), (F.min("published_at") < F.lit(stop)).alias("in_first_run")), POSTING_KEY)
    cols = want.columns
    assert set(rows.columns) == set(cols) and _rows(rows, cols) == _rows(want, cols)


def test_many_waiting_files_take_few_batches(spark, tmp_path):
    # made-up deliveries: each file has a new day and revises the first one
    at = lambda day: dt.datetime(2024, 3, day, 6, tzinfo=dt.timezone.utc)
    source, state = tmp_path / "posting_index.parquet", tmp_path / "state"
    for day in range(1, 14):
        rows = [("A", "R", "raw", dt.date(2024, 2, day), float(day), at(day)), ("A", "R", "raw", dt.date(2024, 1, 31), day * 10.0, at(day))]
        spark.createDataFrame(rows, SCHEMAS["posting_index"]).coalesce(1).write.mode("append").parquet(str(source))
    got = st.posting_stream_monthly(spark, str(tmp_path), str(state))
    assert sorted((r.month.month, r.value, r.n_days) for r in got.collect()) == [(1, 130.0, 1), (2, 7.0, 13)]
    assert 1 < len([name for name in os.listdir(state / "checkpoint" / "commits") if name.isdigit()]) <= st.BATCHES


def test_changelog_files_grow_with_rows_not_with_tasks_times_months(spark, tmp_path):
    at = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(f"S{k}", "R", "raw", dt.date(2024, month, 5), 1.0, at) for month in range(1, 13) for k in range(40)]
    spark.createDataFrame(rows, SCHEMAS["posting_index"]).write.parquet(str(tmp_path / "posting_index.parquet"))
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        got = st.posting_stream_current(spark, str(tmp_path), str(tmp_path / "state")).count()
    finally:
        spark.conf.set(setting, before)
    batches = len(list((tmp_path / "state" / "checkpoint" / "commits").glob("[0-9]*")))
    files = list((tmp_path / "state" / "days").glob("month=*/*.parquet"))
    assert got == len(rows) and len(files) <= batches * (12 + int(spark.conf.get("spark.sql.shuffle.partitions")))


def test_logged_deliveries_are_shuffled_once(spark):
    at = lambda day: dt.datetime(2024, 3, day, 6, tzinfo=dt.timezone.utc)
    key = ("A", "R", "raw", dt.date(2024, 2, 1))
    log = spark.createDataFrame([(*key, at(1), 1.0, 1), (*key, at(1), 1.0, 2), (*key, at(2), None, 2)],
                                "sector_name string, region string, variant string, obs_date date, published_at timestamp, value double, run int")
    rows = st._logged_rows(log)
    assert [(r.value, r.n_versions, r.in_first_run) for r in rows.collect()] == [(None, 2, True)]
    assert rows._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].count("Exchange hashpartitioning") == 1
