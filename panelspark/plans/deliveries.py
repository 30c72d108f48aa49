"""Delivery feeds to current tables, and audits of the deliveries.

The posting index and remote-share feeds deliver rows repeatedly: exact
repeats, revisions with a later ``published_at``, and late rows. The current
table keeps, per key, the delivery with the greatest ``published_at`` (an upsert
by key), so rerunning with the same deliveries changes nothing and row order
never matters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from panelspark.functions.columns import nan_to_null, utc_date
from panelspark.operators.latest import latest_per_key, upsert_latest
from panelspark.operators.panel import monthly_panel
from panelspark.plans.dates import LATE_DELIVERY_DAYS
from panelspark.session import fresh_dir, materialize
from panelspark.sources.releases import publish, published, read_version, versions
from panelspark.sources.tables import read_table, utc_time

POSTING_KEY = ["sector_name", "region", "variant", "obs_date"]
SHARE_KEY = ["sector_name", "region", "obs_date"]


def current_postings_raw(raw: DataFrame) -> DataFrame:
    """Latest delivery per (sector, region, variant, day), value as delivered (NaN kept)."""
    return latest_per_key(raw.repartition(*POSTING_KEY), POSTING_KEY, "published_at", ["value"])


def current_postings(raw: DataFrame) -> DataFrame:
    """Current posting rows with NaN turned into NULL; zero values are kept."""
    cur = current_postings_raw(raw)
    return cur.select(*POSTING_KEY, nan_to_null("value").alias("value"), "published_at")


def with_reason(current_raw: DataFrame) -> DataFrame:
    """Add why a value is unusable: null, nan or nonpositive; NULL for usable ones."""
    v = F.col("value")
    reason = (F.when(v.isNull(), F.lit("null")).when(F.isnan(v), F.lit("nan"))
              .when(v <= 0, F.lit("nonpositive")))
    return current_raw.withColumn("reason", reason)


def posting_quarantine(current_raw: DataFrame) -> DataFrame:
    """Current rows whose value is unusable, with the reason."""
    return with_reason(current_raw).filter(F.col("reason").isNotNull())


def posting_quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current posting rows held back from analysis: value NULL, NaN or not positive,
    with the reason."""
    cur = current_postings_raw(read_table(spark, data_dir, "posting_index"))
    return posting_quarantine(cur).select(*POSTING_KEY, "value", "published_at", "reason")


def _next_version(spark: SparkSession, root: str, name: str, merge) -> DataFrame:
    """Publish what ``merge`` makes of the latest version of a table (None before the first), and read it."""
    before = read_version(spark, root, name) if versions(spark, root) else None
    return read_version(spark, root, name, publish(spark, root, {name: merge(before)}))


def posting_delivery_ingest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Current posting table: one row per series, variant and day.

    The deliveries are merged into the table stored under ``root`` (a new one by default):
    later deliveries replace earlier ones, and the same deliveries again change nothing. The stored rows
    keep their value as delivered and say in ``reason`` why one is held back from analysis.
    """
    deliveries = read_table(spark, data_dir, "posting_index")
    merge = lambda before: with_reason(current_postings_raw(deliveries) if before is None else
                                       upsert_latest(before, deliveries, POSTING_KEY, "published_at", ["value"]))
    current = _next_version(spark, root or fresh_dir(spark, "current-postings"), "current_postings", merge)
    return current.select(*POSTING_KEY, nan_to_null("value").alias("value"), "published_at")


def posting_versions(deliveries: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Every version of each posting value with the time it was valid.

    With a stored ``history``, the deliveries are added to it and close the versions that
    they replace; deliveries already in it change nothing. A late delivery takes its place
    by the time it was published.
    """
    rows = deliveries.select(*POSTING_KEY, "published_at", nan_to_null("value").alias("value"))
    if history is not None:
        rows = rows.unionByName(history.select(*POSTING_KEY, F.col("valid_from").alias("published_at"), "value"))
    # The revisions of one series-day. The day comes first, as sorting compares it fastest
    by_time = Window.partitionBy(*reversed(POSTING_KEY)).orderBy("published_at")
    time = F.struct("published_at")  # never null itself, so the first row of a key is no copy
    rows = rows.withColumn("copy", F.lag(time).over(by_time).eqNullSafe(time)).where("not copy")
    return rows.select(
        *POSTING_KEY, F.row_number().over(by_time).alias("version"), "value", F.col("published_at").alias("valid_from"),
        F.lead("published_at").over(by_time).alias("valid_to"))


def posting_version_history(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """All versions of all posting values, so that the state at any past time can be read.

    The deliveries are added to the history stored under ``root`` (a new one by default).
    """
    deliveries = read_table(spark, data_dir, "posting_index")
    return _next_version(spark, root or fresh_dir(spark, "posting-history"), "posting_history",
                         lambda before: posting_versions(deliveries, before))


def posting_delivery_withdrawal(spark: SparkSession, data_dir: str, start: dt.datetime = dt.datetime(2023, 3, 1),
                                end: dt.datetime = dt.datetime(2023, 4, 1), root: str | None = None) -> DataFrame:
    """Withdraw the deliveries of a faulty period (UTC, the end excluded) and bring back the values that they had replaced.

    One row per current value that came from the period: 'restored' with its latest other delivery,
    or 'removed' if there is none. A new version under ``root`` holds the corrected current table and
    monthly means, and the withdrawn deliveries; merging those into the corrected table gives the one
    from before. A rerun gives the same version again.
    """
    deliveries = read_table(spark, data_dir, "posting_index")
    faulty = lambda at: (F.col(at) >= utc_time(start)) & (F.col(at) < utc_time(end))
    other = F.when(~faulty("published_at"), F.col("published_at"))
    # few deliveries share a key within one input split, so combining before the shuffle would only fill memory
    keys = materialize(spark, deliveries.repartition(*POSTING_KEY).groupBy(*POSTING_KEY).agg(
        F.max("published_at").alias("last"), nan_to_null(F.max_by("value", "published_at")).alias("withdrawn_value"),
        F.max(other).alias("published_at"), nan_to_null(F.max_by("value", other)).alias("value")), "withdrawal")
    current = keys.where("published_at is not null").select(*POSTING_KEY, "value", "published_at")
    publish(spark, root or fresh_dir(spark, "withdrawal-results"), {
        "current_postings": current, "withdrawn_deliveries": deliveries.where(faulty("published_at")).distinct(),
        "posting_monthly_panel": monthly_panel(current, ["sector_name", "region", "variant"], "obs_date", "value")})
    change = F.when(F.col("published_at").isNull(), F.lit("removed")).otherwise(F.lit("restored"))
    return keys.where(faulty("last")).select(*POSTING_KEY, change.alias("change"), "withdrawn_value", "value", "published_at")


WITHDRAWAL_SQL = """
WITH d AS (SELECT DISTINCT sector_name, region, variant, obs_date, published_at, CASE WHEN isnan(value) THEN NULL ELSE value END AS value,
                  published_at >= TIMESTAMPTZ '2023-03-01 00:00:00+00' AND published_at < TIMESTAMPTZ '2023-04-01 00:00:00+00' AS faulty
           FROM posting_index),
n AS (SELECT *, row_number() OVER (PARTITION BY sector_name, region, variant, obs_date ORDER BY published_at DESC) AS rn FROM d),
r AS (SELECT *, row_number() OVER (PARTITION BY sector_name, region, variant, obs_date ORDER BY published_at DESC) AS left_rn FROM d WHERE NOT faulty)
SELECT n.sector_name, n.region, n.variant, n.obs_date, CASE WHEN r.left_rn IS NULL THEN 'removed' ELSE 'restored' END AS change,
       n.value AS withdrawn_value, r.value, r.published_at
FROM n LEFT JOIN r ON r.left_rn = 1 AND (r.sector_name, r.region, r.variant, r.obs_date) = (n.sector_name, n.region, n.variant, n.obs_date)
WHERE n.rn = 1 AND n.faulty
"""


VERSION_HISTORY_SQL = """
SELECT sector_name, region, variant, obs_date,
       (row_number() OVER w)::INTEGER AS version, CASE WHEN isnan(value) THEN NULL ELSE value END AS value,
       published_at AS valid_from, lead(published_at) OVER w AS valid_to
FROM (SELECT DISTINCT sector_name, region, variant, obs_date, published_at, value FROM posting_index)
WINDOW w AS (PARTITION BY sector_name, region, variant, obs_date ORDER BY published_at)
"""

CURRENT_POSTINGS_SQL = """
SELECT sector_name, region, variant, obs_date,
       CASE WHEN isnan(value) THEN NULL ELSE value END AS value, published_at
FROM (SELECT *, row_number() OVER (PARTITION BY sector_name, region, variant, obs_date
                                   ORDER BY published_at DESC) AS rn
      FROM posting_index)
WHERE rn = 1
"""


def current_shares(raw: DataFrame) -> DataFrame:
    """Latest remote-share delivery per (sector, region, day), NaN as NULL,
    with ``in_range`` true for 0 <= value <= 100 and NULL for a NULL value."""
    cur = latest_per_key(raw.repartition(*SHARE_KEY), SHARE_KEY, "published_at", ["value"])
    v = nan_to_null("value")
    return cur.select(*SHARE_KEY, v.alias("value"),
                      F.when(v.isNotNull(), v.between(0, 100)).alias("in_range"), "published_at")


def share_quarantine(current: DataFrame) -> DataFrame:
    """Current share rows that are NULL or outside 0 to 100, with the reason."""
    reason = F.when(F.col("value").isNull(), F.lit("null")).when(~F.col("in_range"),
                                                                 F.lit("out_of_range"))
    return current.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def share_quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current remote-share rows that are NULL or outside 0 to 100, with the reason."""
    cur = current_shares(read_table(spark, data_dir, "remote_share"))
    return share_quarantine(cur).select(*SHARE_KEY, "value", "published_at", "reason")


@published()
def remote_share_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current remote-share table: one row per series and day, range-checked."""
    return current_shares(read_table(spark, data_dir, "remote_share"))


CURRENT_SHARES_SQL = """
SELECT sector_name, region, obs_date, v AS value,
       CASE WHEN v IS NULL THEN NULL ELSE v BETWEEN 0 AND 100 END AS in_range, published_at
FROM (SELECT sector_name, region, obs_date, published_at,
             CASE WHEN isnan(value) THEN NULL ELSE value END AS v,
             row_number() OVER (PARTITION BY sector_name, region, obs_date
                                ORDER BY published_at DESC) AS rn
      FROM remote_share)
WHERE rn = 1
"""


def posting_late_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series and variant: deliveries, late deliveries (lag > 7 days) and the
    largest lag, with lag measured from the day observed to the UTC delivery day."""
    raw = read_table(spark, data_dir, "posting_index")
    keys = ["sector_name", "region", "variant"]
    once = raw.select(*keys, "obs_date", "published_at").distinct()
    lag = F.datediff(utc_date("published_at"), F.col("obs_date"))
    return (once.withColumn("lag_days", lag).groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n_deliveries"),
                 F.count(F.when(F.col("lag_days") > LATE_DELIVERY_DAYS, 1)).alias("n_late"),
                 F.max("lag_days").cast("int").alias("max_lag_days")))


LATE_DELIVERY_AUDIT_SQL = """
SELECT sector_name, region, variant, count(*) AS n_deliveries,
       count(*) FILTER (WHERE lag_days > 7) AS n_late, max(lag_days)::INTEGER AS max_lag_days
FROM (SELECT DISTINCT sector_name, region, variant, obs_date, published_at,
             date_diff('day', obs_date, CAST(timezone('UTC', published_at) AS DATE)) AS lag_days
      FROM posting_index)
GROUP BY sector_name, region, variant
"""


def posting_revision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every series-day delivered at more than one time, with first and final values.

    Deliveries equal in key and time are copies, so they collapse to one version
    first; versions are then counted and their first and final values taken, both
    as hash aggregations.
    """
    raw = read_table(spark, data_dir, "posting_index")
    versions = raw.groupBy(*POSTING_KEY, "published_at").agg(F.max(nan_to_null("value")).alias("v"))
    out = versions.groupBy(*POSTING_KEY).agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.min_by("v", "published_at").alias("first_value"),
        F.max_by("v", "published_at").alias("final_value"),
        F.min("published_at").alias("first_published"),
        F.max("published_at").alias("final_published"))
    return out.filter(F.col("n_versions") > 1)


REVISION_AUDIT_SQL = """
WITH d AS (SELECT sector_name, region, variant, obs_date, published_at,
                  CASE WHEN isnan(value) THEN NULL ELSE value END AS v
           FROM posting_index),
r AS (SELECT *, row_number() OVER (PARTITION BY sector_name, region, variant, obs_date
                                   ORDER BY published_at) AS a,
             row_number() OVER (PARTITION BY sector_name, region, variant, obs_date
                                ORDER BY published_at DESC) AS b,
             count(DISTINCT published_at) OVER (PARTITION BY sector_name, region, variant, obs_date) AS nv
      FROM d)
SELECT f.sector_name, f.region, f.variant, f.obs_date, f.nv AS n_versions,
       f.v AS first_value, l.v AS final_value, f.published_at AS first_published,
       l.published_at AS final_published
FROM r f JOIN r l USING (sector_name, region, variant, obs_date)
WHERE f.a = 1 AND l.b = 1 AND f.nv > 1
"""


def _duplicates(df: DataFrame, feed: str) -> DataFrame:
    # Grouping on every column treats NULL as equal to NULL and NaN as equal to NaN. Rows are shuffled first:
    # copies rarely lie in one input split, so combining before the shuffle would only fill memory.
    groups = df.repartition(*[c for c in df.columns if c != "value"]).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("c"))
    return groups.agg(F.lit(feed).alias("feed"), F.coalesce(F.sum("c"), F.lit(0)).cast("long").alias("n_rows"),
                      F.count(F.lit(1)).alias("n_distinct")) \
                 .withColumn("n_repeated", F.col("n_rows") - F.col("n_distinct"))


def delivery_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeated deliveries per feed: rows, distinct rows and repeats."""
    return _duplicates(read_table(spark, data_dir, "posting_index"), "posting_index") \
        .unionByName(_duplicates(read_table(spark, data_dir, "remote_share"), "remote_share"))


DUPLICATE_AUDIT_SQL = """
SELECT 'posting_index' AS feed, (SELECT count(*) FROM posting_index) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM posting_index)) AS n_distinct,
       (SELECT count(*) FROM posting_index) - (SELECT count(*) FROM (SELECT DISTINCT * FROM posting_index)) AS n_repeated
UNION ALL
SELECT 'remote_share', (SELECT count(*) FROM remote_share),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM remote_share)),
       (SELECT count(*) FROM remote_share) - (SELECT count(*) FROM (SELECT DISTINCT * FROM remote_share))
"""


def posting_value_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusable current posting values by reason, per sector and variant."""
    cur = current_postings_raw(read_table(spark, data_dir, "posting_index"))
    v = F.col("value")
    return (cur.groupBy("sector_name", "variant")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count(F.when(v.isNull(), 1)).alias("n_null"),
                 F.count(F.when(F.isnan(v), 1)).alias("n_nan"),
                 F.count(F.when(~F.isnan(v) & (v <= 0), 1)).alias("n_nonpositive")))


VALUE_QUALITY_SQL = """
SELECT sector_name, variant, count(*) AS n_rows,
       count(*) FILTER (WHERE value IS NULL) AS n_null,
       count(*) FILTER (WHERE isnan(value)) AS n_nan,
       count(*) FILTER (WHERE NOT isnan(value) AND value <= 0) AS n_nonpositive
FROM (SELECT *, row_number() OVER (PARTITION BY sector_name, region, variant, obs_date
                                   ORDER BY published_at DESC) AS rn
      FROM posting_index)
WHERE rn = 1
GROUP BY sector_name, variant
"""


POSTING_QUARANTINE_SQL = """
SELECT sector_name, region, variant, obs_date, value, published_at,
       CASE WHEN value IS NULL THEN 'null' WHEN isnan(value) THEN 'nan' ELSE 'nonpositive' END AS reason
FROM (SELECT *, row_number() OVER (PARTITION BY sector_name, region, variant, obs_date
                                   ORDER BY published_at DESC) AS rn
      FROM posting_index)
WHERE rn = 1 AND (value IS NULL OR isnan(value) OR value <= 0)
"""

SHARE_QUARANTINE_SQL = f"""
SELECT sector_name, region, obs_date, value, published_at,
       CASE WHEN value IS NULL THEN 'null' ELSE 'out_of_range' END AS reason
FROM ({CURRENT_SHARES_SQL})
WHERE value IS NULL OR NOT in_range
"""
