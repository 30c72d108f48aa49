"""Posting and remote-share panels: monthly cells, changes around the event,
treatment features and rebased indices.

All jobs start from the current tables (latest delivery per key). Filters on
variant and day are grouping keys of that dedup, so Catalyst pushes them below
the aggregation into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.columns import iso_week, safe_log
from panelspark.operators.panel import (
    base_to_late_change, event_window, monthly_panel, period_mean, pre_post_change, rebase,
)
from panelspark.plans.dates import (
    BASELINE_END, BASELINE_START, EVENT_DATE, LATE_END, LATE_START, REFERENCE_MONTH, calendar_month_end,
)
from panelspark.plans.deliveries import current_postings, current_shares
from panelspark.sources.releases import published
from panelspark.sources.tables import read_table, stored_conf

SERIES = ["sector_name", "region"]


def store_current(spark: SparkSession, data_dir: str, posting_path: str,
                  share_path: str | None = None) -> None:
    """Write the current posting (and share) tables once, partitioned by variant and
    month of the day observed, and let the session's later jobs over ``data_dir`` read them."""
    cur = current_postings(read_table(spark, data_dir, "posting_index"))
    # rebalancing gives each partition few files, and splits large ones over tasks
    (cur.withColumn("month", F.trunc("obs_date", "month")).hint("rebalance", "variant", "month").write.mode("overwrite")
     .partitionBy("variant", "month").parquet(posting_path))
    spark.conf.set(stored_conf("posting_index", data_dir), posting_path)
    if share_path:
        sh = current_shares(read_table(spark, data_dir, "remote_share"))
        (sh.withColumn("month", F.trunc("obs_date", "month")).hint("rebalance", "month").write.mode("overwrite")
         .partitionBy("month").parquet(share_path))
        spark.conf.set(stored_conf("remote_share", data_dir), share_path)


def postings(spark: SparkSession, data_dir: str, variant: str | None = None) -> DataFrame:
    """Current posting rows, optionally of one variant (from the stored current
    table when the session names one)."""
    stored = spark.conf.get(stored_conf("posting_index", data_dir), None)
    if stored:
        cur = spark.read.parquet(stored).select(
            "sector_name", "region", "variant", "obs_date", "value", "published_at")
    else:
        cur = current_postings(read_table(spark, data_dir, "posting_index"))
    return cur if variant is None else cur.filter(F.col("variant") == variant)


def shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current remote-share rows (from the stored table when the session names one)."""
    stored = spark.conf.get(stored_conf("remote_share", data_dir), None)
    if stored:
        return spark.read.parquet(stored).select(
            "sector_name", "region", "obs_date", "value", "in_range", "published_at")
    return current_shares(read_table(spark, data_dir, "remote_share"))


@published()
def posting_monthly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the non-null current values per series, variant and month (observed cells)."""
    return monthly_panel(postings(spark, data_dir), SERIES + ["variant"], "obs_date", "value")


MONTHLY_PANEL_SQL = """
SELECT sector_name, region, variant, date_trunc('month', obs_date)::DATE AS month,
       avg(v) AS value, count(v) AS n_days
FROM (SELECT *, CASE WHEN isnan(value) THEN NULL ELSE value END AS v,
             row_number() OVER (PARTITION BY sector_name, region, variant, obs_date
                                ORDER BY published_at DESC) AS rn
      FROM posting_index)
WHERE rn = 1 AND v IS NOT NULL
GROUP BY ALL
"""


def days_of(*months: tuple[dt.date, dt.date]) -> Column:
    """Whether ``obs_date`` lies in one of the ranges of months. It is a key of the current rows, so the filter reaches the scan."""
    inside = [F.col("obs_date").between(F.lit(first), F.lit(calendar_month_end(last))) for first, last in months]
    return reduce(lambda a, b: a | b, inside)


def sa_monthly(spark: SparkSession, data_dir: str, days: Column | None = None) -> DataFrame:
    """Monthly cells of the seasonally adjusted variant, of certain days if these are given."""
    rows = postings(spark, data_dir, "sa")
    return monthly_panel(rows if days is None else rows.filter(days), SERIES, "obs_date", "value")


def remote_share_monthly_panel(spark: SparkSession, data_dir: str, days: Column | None = None) -> DataFrame:
    """Mean remote share (percent) per series and month, observed cells only, of certain days if these are given."""
    rows = shares(spark, data_dir)
    return monthly_panel(rows if days is None else rows.filter(days), SERIES, "obs_date", "value", out_value="share")


SHARE_MONTHLY_PANEL_SQL = """
SELECT sector_name, region, date_trunc('month', obs_date)::DATE AS month,
       avg(v) AS share, count(v) AS n_days
FROM (SELECT *, CASE WHEN isnan(value) THEN NULL ELSE value END AS v,
             row_number() OVER (PARTITION BY sector_name, region, obs_date
                                ORDER BY published_at DESC) AS rn
      FROM remote_share)
WHERE rn = 1 AND v IS NOT NULL
GROUP BY ALL
"""


@published("csv", order=lambda: [F.desc_nulls_last("pct_change"), *SERIES])
def posting_pre_post_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: mean raw index in the year before and after the event, and the
    percent change, ordered by change (largest first, missing last)."""
    return pre_post_change(postings(spark, data_dir, "raw"), SERIES, "obs_date", "value",
                           EVENT_DATE, years=1, event_day_is_post=True)


PRE_POST_CHANGE_SQL = """
WITH cur AS (
  SELECT sector_name, region, obs_date, CASE WHEN isnan(value) THEN NULL ELSE value END AS v
  FROM (SELECT *, row_number() OVER (PARTITION BY sector_name, region, variant, obs_date
                                     ORDER BY published_at DESC) AS rn
        FROM posting_index WHERE variant = 'raw')
  WHERE rn = 1),
g AS (
  SELECT sector_name, region,
         avg(v) FILTER (WHERE obs_date < DATE '2022-11-30') AS pre_avg,
         avg(v) FILTER (WHERE obs_date >= DATE '2022-11-30') AS post_avg,
         count(v) FILTER (WHERE obs_date < DATE '2022-11-30') AS n_pre
  FROM cur
  WHERE v IS NOT NULL AND obs_date >= DATE '2021-11-30' AND obs_date < DATE '2023-11-30'
  GROUP BY ALL)
SELECT sector_name, region, pre_avg, post_avg,
       CASE WHEN pre_avg <> 0 THEN (post_avg - pre_avg) / pre_avg * 100 END AS pct_change
FROM g WHERE n_pre > 0
ORDER BY pct_change DESC NULLS LAST, sector_name, region
"""


def sector_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre/post change per sector, all regions pooled."""
    return pre_post_change(postings(spark, data_dir, "raw"), ["sector_name"], "obs_date",
                           "value", EVENT_DATE, years=1, event_day_is_post=True)


@published("csv", order=lambda: [F.desc_nulls_last("pct_change"), "sector_name"])
def sector_pre_post_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sector (regions pooled): mean raw index before and after the event and
    the percent change."""
    return sector_changes(spark, data_dir)


SECTOR_PRE_POST_CHANGE_SQL = """
WITH cur AS (
  SELECT sector_name, obs_date, CASE WHEN isnan(value) THEN NULL ELSE value END AS v
  FROM (SELECT *, row_number() OVER (PARTITION BY sector_name, region, variant, obs_date
                                     ORDER BY published_at DESC) AS rn
        FROM posting_index WHERE variant = 'raw')
  WHERE rn = 1),
g AS (
  SELECT sector_name,
         avg(v) FILTER (WHERE obs_date < DATE '2022-11-30') AS pre_avg,
         avg(v) FILTER (WHERE obs_date >= DATE '2022-11-30') AS post_avg,
         count(v) FILTER (WHERE obs_date < DATE '2022-11-30') AS n_pre
  FROM cur
  WHERE v IS NOT NULL AND obs_date >= DATE '2021-11-30' AND obs_date < DATE '2023-11-30'
  GROUP BY ALL)
SELECT sector_name, pre_avg, post_avg,
       CASE WHEN pre_avg <> 0 THEN (post_avg - pre_avg) / pre_avg * 100 END AS pct_change
FROM g WHERE n_pre > 0
ORDER BY pct_change DESC NULLS LAST, sector_name
"""


def treatment_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current raw rows with a value inside the one-year event window, with the
    post flag (the event day counts as pre) and the ISO week of year."""
    rows = event_window(postings(spark, data_dir, "raw").filter(F.col("value").isNotNull()),
                        "obs_date", EVENT_DATE, years=1)
    return rows.select(*SERIES, "obs_date", "value",
                       (F.col("obs_date") > F.lit(EVENT_DATE)).cast("int").alias("post"),
                       iso_week("obs_date").alias("iso_week"))


def posting_treatment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily estimation rows with post flag and ISO week."""
    return treatment_rows(spark, data_dir)


TREATMENT_FEATURES_SQL = """
SELECT sector_name, region, obs_date, v AS value,
       CASE WHEN obs_date > DATE '2022-11-30' THEN 1 ELSE 0 END::INTEGER AS post,
       weekofyear(obs_date)::INTEGER AS iso_week
FROM (SELECT *, CASE WHEN isnan(value) THEN NULL ELSE value END AS v,
             row_number() OVER (PARTITION BY sector_name, region, variant, obs_date
                                ORDER BY published_at DESC) AS rn
      FROM posting_index WHERE variant = 'raw')
WHERE rn = 1 AND v IS NOT NULL AND obs_date >= DATE '2021-11-30' AND obs_date < DATE '2023-11-30'
"""


def posting_panel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape of the daily estimation panel: rows, series, weeks, date range, and
    min/mean/max rows per series and per ISO week."""
    cells = treatment_rows(spark, data_dir).groupBy(*SERIES, "iso_week").agg(
        F.count(F.lit(1)).alias("c"), F.min("obs_date").alias("first"), F.max("obs_date").alias("last"))
    # totals per series (kind 1) and per week (kind 6) in one aggregation of the cells
    totals = cells.groupingSets([[*SERIES], ["iso_week"]], *SERIES, "iso_week").agg(
        F.grouping_id().alias("kind"), F.sum("c").alias("c"), F.min("first").alias("first"), F.max("last").alias("last"))
    series, week = (F.when(F.col("kind") == kind, F.col("c")) for kind in (1, 6))
    return totals.agg(
        F.coalesce(F.sum(series), F.lit(0)).alias("n_rows"), F.count(series).alias("n_series"), F.count(week).alias("n_weeks"),
        F.min("first").alias("first_date"), F.max("last").alias("last_date"),
        F.min(series).alias("series_rows_min"), F.avg(series).alias("series_rows_mean"), F.max(series).alias("series_rows_max"),
        F.min(week).alias("week_rows_min"), F.avg(week).alias("week_rows_mean"), F.max(week).alias("week_rows_max"))


PANEL_PROFILE_SQL = f"""
WITH t AS ({TREATMENT_FEATURES_SQL}),
s AS (SELECT sector_name, region, count(*) AS c FROM t GROUP BY ALL),
w AS (SELECT iso_week, count(*) AS c FROM t GROUP BY ALL)
SELECT (SELECT count(*) FROM t) AS n_rows, (SELECT count(*) FROM s) AS n_series,
       (SELECT count(*) FROM w) AS n_weeks, (SELECT min(obs_date) FROM t) AS first_date,
       (SELECT max(obs_date) FROM t) AS last_date,
       (SELECT min(c) FROM s) AS series_rows_min, (SELECT avg(c) FROM s) AS series_rows_mean,
       (SELECT max(c) FROM s) AS series_rows_max,
       (SELECT min(c) FROM w) AS week_rows_min, (SELECT avg(c) FROM w) AS week_rows_mean,
       (SELECT max(c) FROM w) AS week_rows_max
"""


def posting_rebased_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly seasonally adjusted index per series, rebased to its 2022-11 value = 100."""
    return rebase(sa_monthly(spark, data_dir), SERIES, "month", "value", REFERENCE_MONTH) \
        .select(*SERIES, "month", "rebased")


SA_MONTHLY_SQL = MONTHLY_PANEL_SQL.replace("FROM posting_index)", "FROM posting_index WHERE variant = 'sa')")

REBASED_INDEX_SQL = f"""
WITH p AS ({SA_MONTHLY_SQL}),
b AS (SELECT sector_name, region, value AS base FROM p WHERE month = DATE '2022-11-01')
SELECT p.sector_name, p.region, p.month,
       CASE WHEN b.base <> 0 THEN 100 * p.value / b.base END AS rebased
FROM p LEFT JOIN b USING (sector_name, region)
"""


def posting_base_to_late_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: 2022-11 level, mean of 2026-03..2026-06, and the percent change."""
    # series without a value on these days have a row too, so all days are read
    return base_to_late_change(sa_monthly(spark, data_dir), SERIES, "month", "value",
                               REFERENCE_MONTH, LATE_START, LATE_END)


BASE_TO_LATE_SQL = f"""
WITH p AS ({SA_MONTHLY_SQL})
SELECT sector_name, region, base, late,
       CASE WHEN base <> 0 THEN (late / base - 1) * 100 END AS change
FROM (SELECT sector_name, region,
             max(value) FILTER (WHERE month = DATE '2022-11-01') AS base,
             avg(value) FILTER (WHERE month BETWEEN DATE '2026-03-01' AND DATE '2026-06-01') AS late
      FROM p GROUP BY ALL)
"""


def remote_share_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: plain mean of the monthly remote shares in the baseline year."""
    return period_mean(remote_share_monthly_panel(spark, data_dir, days_of((BASELINE_START, BASELINE_END))), SERIES, "month", "share",
                       BASELINE_START, BASELINE_END, out_col="share_2021")


SHARE_BASELINE_SQL = f"""
WITH p AS ({SHARE_MONTHLY_PANEL_SQL})
SELECT sector_name, region, avg(share) AS share_2021, count(*) AS n_months
FROM p WHERE month BETWEEN DATE '2021-01-01' AND DATE '2021-12-01'
GROUP BY ALL
"""


def decompose_share(cells: DataFrame, total: str = "total", share: str = "share") -> DataFrame:
    """Split a level by a percentage into log on-site and log remote parts and their gap.

    A log of a value <= 0 is NULL, and the gap is NULL when either part is.
    """
    t, s = F.col(total), F.col(share)
    return (cells.withColumn("log_onsite", safe_log(t * (1 - s / 100)))
            .withColumn("log_remote", safe_log(t * s / 100))
            .withColumn("gap", F.col("log_remote") - F.col("log_onsite")))


def remote_share_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sa posting level split by the remote share, per joined cell."""
    p = sa_monthly(spark, data_dir).select(*SERIES, "month", F.col("value").alias("total"))
    s = remote_share_monthly_panel(spark, data_dir).select(*SERIES, "month", "share")
    return decompose_share(p.join(s, SERIES + ["month"])).select(
        *SERIES, "month", "total", "share", "log_onsite", "log_remote", "gap")


DECOMPOSITION_SQL = f"""
WITH p AS ({SA_MONTHLY_SQL}), s AS ({SHARE_MONTHLY_PANEL_SQL}),
j AS (SELECT p.sector_name, p.region, p.month, p.value AS total, s.share
      FROM p JOIN s USING (sector_name, region, month)),
l AS (SELECT *, CASE WHEN total * (1 - share / 100) > 0 THEN ln(total * (1 - share / 100)) END AS log_onsite,
             CASE WHEN total * share / 100 > 0 THEN ln(total * share / 100) END AS log_remote
      FROM j)
SELECT sector_name, region, month, total, share, log_onsite, log_remote,
       log_remote - log_onsite AS gap
FROM l
"""
