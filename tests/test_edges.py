"""Edge rows: ISO weeks around New Year, group indices with a missing base, and
shares of exactly 0 and 100."""

import datetime as dt
import math

from panelspark.functions.columns import iso_week, utc_date
from panelspark.plans.cohorts import group_index
from panelspark.plans.postings import decompose_share

D = dt.date


def test_iso_week_of_year_around_new_year(spark):
    days = [D(2020, 12, 31), D(2021, 1, 1), D(2021, 1, 3), D(2021, 1, 4), D(2022, 1, 2), D(2023, 1, 1)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r.w for r in df.select(iso_week("d").alias("w")).collect()]
    assert got == [d.isocalendar()[1] for d in days] == [53, 53, 53, 1, 52, 52]


def test_utc_date_ignores_session_time_zone(spark):
    ts = dt.datetime(2024, 3, 1, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert df.select(utc_date("t")).collect()[0][0] == D(2024, 3, 1)
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert df.select(utc_date("t")).collect()[0][0] == D(2024, 3, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_group_index_missing_base_and_zero_weights(spark):
    rebased = spark.createDataFrame(
        [("A", "r1", D(2023, 1, 1), 110.0), ("B", "r1", D(2023, 1, 1), 90.0),
         ("A", "r1", D(2023, 2, 1), 120.0), ("C", "r1", D(2023, 2, 1), None),
         ("Z", "r1", D(2023, 1, 1), 50.0)],
        "sector_name string, region string, month date, rebased double")
    groups = spark.createDataFrame([("A", "g", 3.0), ("B", "g", 1.0), ("C", "g", 1.0), ("Z", "zero", 0.0)],
                                   "sector_name string, group_label string, weight double")
    out = {(r.group_label, r.month): r for r in group_index(rebased, groups).collect()}
    assert out[("g", D(2023, 1, 1))].idx == (3 * 110 + 90) / 4 and out[("g", D(2023, 1, 1))].n_series == 2
    assert out[("g", D(2023, 2, 1))].idx is None          # a member lacks its base value
    assert out[("zero", D(2023, 1, 1))].idx is None       # all weights are 0


def test_share_decomposition_at_0_and_100(spark):
    cells = spark.createDataFrame([(100.0, 0.0), (100.0, 100.0), (0.0, 50.0), (200.0, 25.0)],
                                  "total double, share double")
    rows = decompose_share(cells).orderBy("total", "share").collect()
    zero_total, all_onsite, all_remote, normal = rows[0], rows[1], rows[2], rows[3]
    assert zero_total.log_onsite is None and zero_total.log_remote is None
    assert all_onsite.log_remote is None and all_onsite.gap is None and all_onsite.log_onsite is not None
    assert all_remote.log_onsite is None and all_remote.gap is None
    assert abs(normal.gap - (math.log(50) - math.log(150))) < 1e-12
