"""Sector cohorts: exposure halves, like-for-like changes and how the posting
change relates to exposure across sectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.columns import safe_div
from panelspark.operators.panel import base_to_late_change, latest_value, period_mean, rebase
from panelspark.operators.stats import (
    attach_scalars, exact_median, line_fits, median_split, row_mean, scale_to_max, standardize, weighted_line,
)
from panelspark.plans.dates import (
    BASELINE_END, BASELINE_START, INDEX_START, LATE_END, LATE_START, REFERENCE_MONTH,
)
from panelspark.plans.exposure import (
    EXPOSURE_INDEX_SQL, MEASURES, SOURCES, WEIGHTED_SCORES_SQL, sector_exposure_index,
)
from panelspark.plans.postings import (
    SA_MONTHLY_SQL, SECTOR_PRE_POST_CHANGE_SQL, SERIES, SHARE_MONTHLY_PANEL_SQL,
    days_of, remote_share_monthly_panel, sa_monthly, sector_changes,
)
from panelspark.session import local_copy, materialize


def rebased_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sa cells from the index start, rebased per series to the reference month."""
    cells = sa_monthly(spark, data_dir)
    reb = rebase(cells, SERIES, "month", "value", REFERENCE_MONTH)
    return reb.filter(F.col("month") >= F.lit(INDEX_START))


def group_index(rebased: DataFrame, groups: DataFrame) -> DataFrame:
    """Weighted mean of rebased values per group and month.

    ``groups`` is (sector_name, group_label, weight). idx is NULL when a member
    series lacks a rebased value that month or the weights sum to 0.
    """
    # one row per sector; sectors come from the rule table, which does not grow with the panel
    j = rebased.join(F.broadcast(groups), "sector_name")
    w, r = F.col("weight"), F.col("rebased")
    agg = j.groupBy("group_label", "month").agg(
        F.sum(w * r).alias("_swr"), F.sum(w).alias("_sw"),
        F.count(F.when(r.isNull(), 1)).alias("_n_missing"), F.count(F.lit(1)).alias("n_series"))
    idx = F.when(F.col("_n_missing") > 0, F.lit(None).cast("double")).otherwise(
        safe_div(F.col("_swr"), F.when(F.col("_sw") != 0, F.col("_sw"))))
    return agg.select("group_label", "month", idx.alias("idx"), F.col("n_series").cast("long"))


def exposure_halves(spark: SparkSession, data_dir: str) -> DataFrame:
    """(sector_name, group_label, weight): high or low at the exact median of pc1."""
    idx = sector_exposure_index.compute(spark, data_dir)
    return median_split(idx, "pc1", out_col="group_label").select("sector_name", "group_label", "weight")


def exposure_halves_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted index of high- and low-exposure sectors, rebased to 2022-11 = 100."""
    g = group_index(rebased_series(spark, data_dir), exposure_halves(spark, data_dir))
    return g.select(F.col("group_label").alias("half"), "month", "idx")


def halves_latest_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest non-null value of each half's index and its distance from 100."""
    h = exposure_halves_index(spark, data_dir)
    last = latest_value(h, ["half"], "month", "idx")
    return last.select("half", F.col("month").alias("last_month"), "idx",
                       (F.col("idx") - 100).alias("gap"))


def weighted_group_index(spark: SparkSession, data_dir: str,
                         grouping: DataFrame | dict | None = None) -> DataFrame:
    """Weighted mean of rebased monthly postings per sector group and month.

    ``grouping`` maps sector_name to a group label (a dict or a DataFrame of
    sector_name, group_label); sectors without a label are left out. By default
    sectors are grouped into exposure halves at the median of pc1.
    """
    idx = sector_exposure_index.compute(spark, data_dir).select("sector_name", "weight")
    if grouping is None:
        groups = exposure_halves(spark, data_dir)
    else:
        if isinstance(grouping, dict):
            grouping = spark.createDataFrame(list(grouping.items()), "sector_name string, group_label string")
        groups = grouping.select("sector_name", "group_label").join(idx, "sector_name")
    return group_index(rebased_series(spark, data_dir), groups)


def like_for_like_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change from 2022-11 to the mean of 2026-03..06 for office-type series
    (baseline remote share at or above its median), split at their own median pc1."""
    needed = days_of((REFERENCE_MONTH, REFERENCE_MONTH), (LATE_START, LATE_END))
    ch = base_to_late_change(sa_monthly(spark, data_dir, needed), SERIES, "month", "value",
                             REFERENCE_MONTH, LATE_START, LATE_END)
    sh = period_mean(remote_share_monthly_panel(spark, data_dir, days_of((BASELINE_START, BASELINE_END))), SERIES, "month", "share",
                     BASELINE_START, BASELINE_END, out_col="share_2021")
    pc = sector_exposure_index.compute(spark, data_dir).select("sector_name", "pc1")
    # pc holds one row per sector (bounded by the rule table)
    kept = (ch.join(sh, SERIES).join(F.broadcast(pc), "sector_name")
            .filter(F.col("change").isNotNull() & F.col("share_2021").isNotNull()
                    & F.col("pc1").isNotNull() & (F.col("base") != 0)))
    kept = materialize(spark, kept, "like_for_like")
    office = kept.filter(F.col("share_2021") >= F.lit(exact_median(kept, "share_2021")))
    grouped = median_split(office, "pc1", out_col="group")
    means = grouped.groupBy("group").agg(F.avg("change").alias("group_mean"))
    # two group means
    return grouped.join(F.broadcast(means), "group").select(
        *SERIES, "change", "share_2021", "pc1", "group", "group_mean")


def change_exposure_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sectors with a pooled pre/post change joined to their exposure index.

    One row per sector, fetched once for the several one-row statistics taken over it.
    """
    ch = sector_changes(spark, data_dir).filter(F.col("pct_change").isNotNull())
    return local_copy(ch.join(sector_exposure_index.compute(spark, data_dir), "sector_name"))


def change_vs_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relate each sector's change to its mean exposure z-score: Pearson r,
    employment-weighted r, the least-squares line and the line with squared weights."""
    rows = standardize(change_exposure_rows(spark, data_dir), SOURCES)
    z, _ = row_mean([f"z_{s}" for s in SOURCES])
    rows = scale_to_max(rows.withColumn("z", z), "weight", 1.0, out_col="w")
    use = rows.filter(F.col("z").isNotNull() & (F.col("w") > 0)).select("pct_change", "z", "w")
    w, x, y = F.col("w"), F.col("z"), F.col("pct_change")
    m = use.agg(F.sum(w).alias("sw"), (F.sum(w * x) / F.sum(w)).alias("mx"),
                (F.sum(w * y) / F.sum(w)).alias("my"))
    wm = attach_scalars(use, m).agg(
        F.sum(w * (x - F.col("mx")) * (y - F.col("my"))).alias("cxy"),
        F.sum(w * (x - F.col("mx")) * (x - F.col("mx"))).alias("cxx"),
        F.sum(w * (y - F.col("my")) * (y - F.col("my"))).alias("cyy"))
    base = use.agg(F.count(F.lit(1)).alias("n"), F.regr_sxx("pct_change", "z").alias("sxx"),
                   F.regr_syy("pct_change", "z").alias("syy"), F.regr_sxy("pct_change", "z").alias("sxy"),
                   F.avg("z").alias("mz"), F.avg("pct_change").alias("mp"))
    wl = weighted_line(use, "z", "pct_change", "w", power=2.0) \
        .select(F.col("slope").alias("slope_w2"), F.col("intercept").alias("intercept_w2"))
    ok = (F.col("n") >= 2) & (F.col("sxx") > 0)
    slope = F.when(ok, F.col("sxy") / F.col("sxx"))
    out = attach_scalars(attach_scalars(base, wm), wl)
    return out.select(
        F.col("n").cast("long"),
        F.when(ok & (F.col("syy") > 0), F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy"))).alias("r"),
        safe_div(F.col("cxy"), F.when((F.col("cxx") > 0) & (F.col("cyy") > 0),
                                      F.sqrt(F.col("cxx") * F.col("cyy")))).alias("r_weighted"),
        slope.alias("slope"), (F.col("mp") - slope * F.col("mz")).alias("intercept"),
        "slope_w2", "intercept_w2")


def exposure_line_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line of the sector change on each exposure measure, with r, r2 and x range."""
    return line_fits(change_exposure_rows(spark, data_dir), "pct_change", MEASURES)


def _z_sql(s: str) -> str:
    return f"({s} - avg({s}) OVER ()) / nullif(stddev_samp({s}) OVER (), 0) AS z_{s}"


CHANGE_VS_EXPOSURE_SQL = f"""
WITH c AS ({SECTOR_PRE_POST_CHANGE_SQL}),
j AS (SELECT c.sector_name, c.pct_change, e.* EXCLUDE (sector_name)
      FROM c JOIN ({WEIGHTED_SCORES_SQL}) e USING (sector_name) WHERE c.pct_change IS NOT NULL),
z AS (SELECT pct_change, weight / nullif(max(weight) OVER (), 0) AS w, {', '.join(_z_sql(s) for s in SOURCES)} FROM j),
m AS (SELECT pct_change AS y, w,
             ({' + '.join(f"coalesce(z_{s}, 0)" for s in SOURCES)}) /
             nullif({' + '.join(f"(z_{s} IS NOT NULL)::INT" for s in SOURCES)}, 0) AS x
      FROM z),
u AS (SELECT * FROM m WHERE x IS NOT NULL AND w > 0),
wm AS (SELECT sum(w * x) / sum(w) AS mx, sum(w * y) / sum(w) AS my,
              sum(w * w * x) / sum(w * w) AS mx2, sum(w * w * y) / sum(w * w) AS my2 FROM u),
s AS (SELECT count(*) AS n, regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy, regr_sxy(y, x) AS sxy,
             avg(x) AS ax, avg(y) AS ay,
             sum(w * (x - mx) * (y - my)) AS cxy, sum(w * (x - mx) * (x - mx)) AS cxx,
             sum(w * (y - my) * (y - my)) AS cyy,
             sum(w * w * (x - mx2) * (y - my2)) AS c2xy, sum(w * w * (x - mx2) * (x - mx2)) AS c2xx,
             any_value(mx2) AS mx2, any_value(my2) AS my2
      FROM u, wm)
SELECT n,
       CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN sxy / sqrt(sxx * syy) END AS r,
       CASE WHEN cxx > 0 AND cyy > 0 THEN cxy / sqrt(cxx * cyy) END AS r_weighted,
       CASE WHEN n >= 2 AND sxx > 0 THEN sxy / sxx END AS slope,
       CASE WHEN n >= 2 AND sxx > 0 THEN ay - sxy / sxx * ax END AS intercept,
       CASE WHEN c2xx > 0 THEN c2xy / c2xx END AS slope_w2,
       CASE WHEN c2xx > 0 THEN my2 - c2xy / c2xx * mx2 END AS intercept_w2
FROM s
"""


_REBASED_HALVES_SQL = f"""
e AS ({EXPOSURE_INDEX_SQL}),
h AS (SELECT sector_name, weight,
             CASE WHEN pc1 >= (SELECT median(pc1) FROM e) THEN 'high' ELSE 'low' END AS grp FROM e),
p AS ({SA_MONTHLY_SQL}),
b AS (SELECT sector_name, region, value AS base FROM p WHERE month = DATE '2022-11-01'),
r AS (SELECT p.sector_name, p.region, p.month,
             CASE WHEN b.base <> 0 THEN 100 * p.value / b.base END AS rebased
      FROM p LEFT JOIN b USING (sector_name, region) WHERE p.month >= DATE '2022-01-01'),
j AS (SELECT h.grp, r.month, h.weight, r.rebased FROM r JOIN h USING (sector_name))"""

GROUP_INDEX_SQL = f"""
WITH {_REBASED_HALVES_SQL}
SELECT grp AS group_label, month,
       CASE WHEN count(*) FILTER (WHERE rebased IS NULL) > 0 THEN NULL
            WHEN sum(weight) <> 0 THEN sum(weight * rebased) / sum(weight) END AS idx,
       count(*) AS n_series
FROM j GROUP BY grp, month
"""

HALVES_INDEX_SQL = f"""
SELECT group_label AS half, month, idx FROM ({GROUP_INDEX_SQL})
"""

HALVES_LATEST_GAP_SQL = f"""
SELECT half, month AS last_month, idx, idx - 100 AS gap
FROM (SELECT *, row_number() OVER (PARTITION BY half ORDER BY month DESC) AS rn
      FROM ({HALVES_INDEX_SQL}) WHERE idx IS NOT NULL)
WHERE rn = 1
"""

LIKE_FOR_LIKE_SQL = f"""
WITH p AS ({SA_MONTHLY_SQL}),
ch AS (SELECT sector_name, region,
              max(value) FILTER (WHERE month = DATE '2022-11-01') AS base,
              avg(value) FILTER (WHERE month BETWEEN DATE '2026-03-01' AND DATE '2026-06-01') AS late
       FROM p GROUP BY ALL),
c2 AS (SELECT *, CASE WHEN base <> 0 THEN (late / base - 1) * 100 END AS change FROM ch),
sh AS (SELECT sector_name, region, avg(share) AS share_2021 FROM ({SHARE_MONTHLY_PANEL_SQL})
       WHERE month BETWEEN DATE '2021-01-01' AND DATE '2021-12-01' GROUP BY ALL),
e AS ({EXPOSURE_INDEX_SQL}),
k AS (SELECT c2.sector_name, c2.region, c2.change, sh.share_2021, e.pc1
      FROM c2 JOIN sh USING (sector_name, region) JOIN e USING (sector_name)
      WHERE c2.change IS NOT NULL AND sh.share_2021 IS NOT NULL AND e.pc1 IS NOT NULL AND c2.base <> 0),
o AS (SELECT * FROM k WHERE share_2021 >= (SELECT median(share_2021) FROM k)),
g AS (SELECT *, CASE WHEN pc1 >= (SELECT median(pc1) FROM o) THEN 'high' ELSE 'low' END AS "group" FROM o)
SELECT sector_name, region, change, share_2021, pc1, "group",
       avg(change) OVER (PARTITION BY "group") AS group_mean
FROM g
"""

LINE_FITS_SQL = f"""
WITH c AS ({SECTOR_PRE_POST_CHANGE_SQL}),
j AS (SELECT c.pct_change AS y, e.* FROM c JOIN ({EXPOSURE_INDEX_SQL}) e USING (sector_name)
      WHERE c.pct_change IS NOT NULL),
l AS ({' UNION ALL '.join(f"SELECT '{m}' AS measure, {m}::DOUBLE AS x, y FROM j" for m in MEASURES)}),
f AS (SELECT measure, count(*) AS n, regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy,
             regr_sxy(y, x) AS sxy, avg(x) AS mx, avg(y) AS my, min(x) AS x_min, max(x) AS x_max
      FROM l WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY measure),
m AS (SELECT unnest([{', '.join(f"'{m}'" for m in MEASURES)}]) AS measure)
SELECT m.measure, coalesce(f.n, 0) AS n,
       CASE WHEN f.n >= 2 AND f.sxx > 0 THEN f.sxy / f.sxx END AS slope,
       CASE WHEN f.n >= 2 AND f.sxx > 0 THEN f.my - f.sxy / f.sxx * f.mx END AS intercept,
       CASE WHEN f.n >= 2 AND f.sxx > 0 AND f.syy > 0 THEN f.sxy / sqrt(f.sxx * f.syy) END AS r,
       CASE WHEN f.n >= 2 AND f.sxx > 0 AND f.syy > 0 THEN f.sxy * f.sxy / (f.sxx * f.syy) END AS r2,
       f.x_min, f.x_max
FROM m LEFT JOIN f USING (measure)
"""
