"""Fixed-effects models of the posting panel around the event.

* ``posting_twfe``: daily raw index on a post flag with series and ISO-week
  effects, errors clustered by series.
* ``posting_twfe_exposure``: adds a regime-switching exposure and its
  interaction with the post flag, with partial R-squared against the base model.
* ``exposure_event_study``: log monthly index on pc1 x month (one month omitted)
  with series and month effects; ``remote_triple_difference`` fits log on-site,
  log remote and their gap on one shared design.

All fits go through ``operators.absorb.fit_fixed_effects``: rows are reduced
to cells by Spark and only a small normal-equation system reaches the driver.
Results are coefficient-sized tables.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark import StorageLevel

from panelspark.functions.columns import safe_log
from panelspark.functions.tdist import f_sf
from panelspark.operators.absorb import fit_fixed_effects
from panelspark.operators.stats import confidence_band, standardize
from panelspark.plans.dates import PANEL_START, REFERENCE_MONTH, SHARE_PANEL_END
from panelspark.plans.exposure import (
    EXPOSURE_INDEX_SQL, SOURCES, WEIGHTED_SCORES_SQL, sector_exposure_index,
)
from panelspark.plans.postings import (
    SA_MONTHLY_SQL, SERIES, SHARE_MONTHLY_PANEL_SQL, TREATMENT_FEATURES_SQL, decompose_share,
    remote_share_monthly_panel, sa_monthly, treatment_rows,
)
from panelspark.session import materialize
from panelspark.sources.releases import published
from panelspark.sources.store import save_model

Z95 = 1.96
# Sources averaged into the post-event regime of the exposure.
POST_REGIME_SOURCES = ["genai_tasks", "task_rating", "applicability", "observed_usage"]
PRE_REGIME_SOURCE = "ability_overlap"


def regime_exposure(counts: DataFrame, index: DataFrame) -> DataFrame:
    """Each sector's exposure ``before`` and ``after`` the event.

    ``counts`` has the number of panel rows (``n``) per ``sector_name``. The sectors' five scores are
    z-scored over these rows (sample sd); before the event a sector has the z-score of one source,
    after it the mean of those of the others. Both are NULL if either is missing.
    """
    sectors = counts.join(index, "sector_name", "left").select("sector_name", "n", *SOURCES).toPandas()  # one row per sector
    n, scores = sectors[["n"]].to_numpy(float), sectors[SOURCES].to_numpy(float)
    total = (n * ~np.isnan(scores)).sum(axis=0)
    with np.errstate(divide="ignore", invalid="ignore"):
        off = scores - np.nansum(n * scores, axis=0) / total
        sd = np.sqrt(np.nansum(n * off ** 2, axis=0) / (total - 1))
        z = np.where(sd > 0, off / sd, np.nan)
        later = z[:, [SOURCES.index(s) for s in POST_REGIME_SOURCES]]
        after = np.nansum(later, axis=1) / (~np.isnan(later)).sum(axis=1)
    before = z[:, SOURCES.index(PRE_REGIME_SOURCE)]
    rows = [(s, float(x), float(y)) for s, x, y in zip(sectors["sector_name"], before, after) if np.isfinite([x, y]).all()]
    return counts.sparkSession.createDataFrame(rows, "sector_name string, before double, after double")


def regime_rows(rows: DataFrame, index: DataFrame, count: str | None = None) -> DataFrame:
    """Attach the regime-switching exposure ``x`` and ``post_x`` to panel rows, or to rows that stand for ``count`` of them."""
    counts = rows.groupBy("sector_name").agg((F.sum(count) if count else F.count(F.lit(1))).alias("n"))
    x = F.when(F.col("post") == 1, F.col("after")).otherwise(F.col("before"))
    # adding 0.0 turns the -0.0 of (0 * negative x) into 0.0
    return (rows.join(F.broadcast(regime_exposure(counts, index)), "sector_name", "left")  # one row per sector
            .withColumn("x", x + F.lit(0.0)).withColumn("post_x", F.col("post") * F.col("x") + F.lit(0.0)))


GROUPED = ("n", "spread")


def exposure_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily panel reduced once: per series, week and side of the event the number of rows,
    their mean ``value`` and its variance (``spread``), with the exposure, which is the same for all of them."""
    days = treatment_rows(spark, data_dir).groupBy(*SERIES, "iso_week", "post").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("value"), F.var_pop("value").alias("spread"))
    return regime_rows(materialize(spark, days, "exposure-cells"), sector_exposure_index.compute(spark, data_dir), "n")


def regime_exposure_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily estimation rows with the regime-switching exposure and post x exposure."""
    rows = treatment_rows(spark, data_dir)
    out = regime_rows(rows, sector_exposure_index.compute(spark, data_dir))
    return out.select(*SERIES, "obs_date", "post", "x", "post_x")


def _num(v) -> float | None:
    """A coefficient as a plain float, NULL when it is not identified."""
    v = float(v)
    return None if math.isnan(v) else v


def _twfe_fit(rows: DataFrame, xs: list[str], **options):
    return fit_fixed_effects(rows, SERIES, "iso_week", xs, ["value"], correction="panel", **options)


@published()
def posting_twfe(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Level shift of the daily raw index after the event, with series and ISO-week
    effects and errors clustered by series (scaled by N/(N-K)).

    With ``model_path`` the one-row result is also stored there, as JSON.
    """
    fit = _twfe_fit(treatment_rows(spark, data_dir), ["post"])
    coef, se = _num(fit.coef[0, 0]), _num(fit.se[0, 0])
    r2w = float(1.0 - fit.ssr[0] / fit.tss_within[0]) if fit.tss_within[0] > 0 else None
    lo = coef - Z95 * se if coef is not None and se is not None else None
    hi = coef + Z95 * se if coef is not None and se is not None else None
    out = spark.createDataFrame(
        [(fit.n, fit.n_entities, coef, se, lo, hi, r2w)],
        "n long, n_series long, coef double, se double, ci_low double, ci_high double, "
        "r2_within double")
    if model_path:
        save_model(out, model_path)
    return out


def posting_twfe_fit_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit statistics of the base two-way fixed-effects model, one row.

    ``r2`` compares with series and week effects alone (the variation the slope
    can explain); ``r2_within`` with series effects alone. ``f`` is the classical
    test of the slope, ``f_robust`` its Wald form with the clustered covariance,
    and ``f_pool`` tests the series and week effects jointly against pooled least
    squares of value on post with an intercept (numerator degrees of freedom:
    series + weeks - 2). p-values use the F distribution with N - K residual
    degrees of freedom. ``r2_between`` and ``r2_overall`` apply the fitted slope,
    without effects or intercept, to the series means (one per series) and to the
    raw rows; as the model has no intercept their totals are uncentred, so they can
    be negative.
    """
    rows = treatment_rows(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fit = _twfe_fit(rows, ["post"])
        b = F.lit(float(fit.coef[0, 0]))
        pooled = rows.agg(F.regr_syy("value", "post").alias("syy"),
                          F.regr_sxy("value", "post").alias("sxy"),
                          F.regr_sxx("value", "post").alias("sxx"),
                          F.sum(F.pow(F.col("value") - b * F.col("post"), 2)).alias("ssr_o"),
                          F.sum(F.col("value") * F.col("value")).alias("tss_o")).collect()[0]
        between = (rows.groupBy(*SERIES).agg(F.avg("value").alias("yb"), F.avg("post").alias("xb"))
                   .agg(F.sum(F.pow(F.col("yb") - b * F.col("xb"), 2)).alias("ssr_b"),
                        F.sum(F.col("yb") * F.col("yb")).alias("tss_b")).collect()[0])
    finally:
        rows.unpersist()
    ssr = float(fit.ssr[0])
    ssr_effects = float(fit.ssr_of([i for i, n in enumerate(fit.names) if n.startswith("period:")])[0])
    ssr_pooled = float(pooled.syy - (pooled.sxy ** 2 / pooled.sxx if pooled.sxx else 0.0))
    p, n, k = 1, fit.n, fit.k_params
    dfr = n - k
    r2 = 1.0 - ssr / ssr_effects if ssr_effects > 0 else None
    f = (r2 / p) / ((1 - r2) / dfr) if r2 is not None and r2 < 1 else None
    beta = fit.coef[:p, 0]
    f_rob = float(beta @ np.linalg.solve(fit.cov[0][:p, :p], beta) / p)
    df_pool = fit.n_entities + fit.n_periods - 2
    f_pool = ((ssr_pooled - ssr) / df_pool) / (ssr / dfr)
    loglik = -n / 2 * (math.log(2 * math.pi * ssr / n) + 1)
    r2_between = 1 - between.ssr_b / between.tss_b if between.tss_b else None
    r2_overall = 1 - pooled.ssr_o / pooled.tss_o if pooled.tss_o else None
    row = (n, fit.n_entities, fit.n_periods, k, r2,
           float(1 - ssr / fit.tss_within[0]), r2_between, r2_overall, loglik, f,
           f_sf(f, p, dfr) if f is not None else None,
           f_rob, f_sf(f_rob, p, dfr), f_pool, f_sf(f_pool, df_pool, dfr), p, dfr)
    return spark.createDataFrame(
        [tuple(float(v) if isinstance(v, (float, np.floating)) else v for v in row)],
        "n long, n_series long, n_weeks long, k_params long, r2 double, r2_within double, "
        "r2_between double, r2_overall double, loglik double, f double, f_p double, "
        "f_robust double, f_robust_p double, f_pool double, f_pool_p double, df_model long, "
        "df_resid long")


def posting_twfe_exposure(spark: SparkSession, data_dir: str, common_sample: bool = False) -> DataFrame:
    """Full model: post, exposure x and post*x, on rows with x defined; restricted:
    the base model on all its rows. One row per regressor with partial R-squared.

    By default the two models use different samples (rows of unscored sectors stay
    in the restricted one); ``common_sample=True`` fits the restricted model on the
    full model's rows instead.
    """
    xs = ["post", "x", "post_x"]
    cells = exposure_cells(spark, data_dir)
    scored = cells.filter(F.col("x").isNotNull())
    full = _twfe_fit(scored, xs, grouped=GROUPED)
    base = _twfe_fit(scored if common_sample else cells, ["post"], grouped=GROUPED, with_se=False)
    partial = float((base.ssr[0] - full.ssr[0]) / base.ssr[0]) if base.ssr[0] > 0 else None
    out = [(name, _num(full.coef[i, 0]), _num(full.se[i, 0]), full.n, partial)
           for i, name in enumerate(xs)]
    return spark.createDataFrame(out, "regressor string, coef double, se double, n long, "
                                      "partial_r2 double")


def event_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sa cells from the panel start with the sector's pc1 and y = ln(mean);
    cells with NULL pc1 or a mean <= 0 are dropped."""
    cells = sa_monthly(spark, data_dir).filter(F.col("month") >= F.lit(PANEL_START))
    pc = sector_exposure_index.compute(spark, data_dir).filter(F.col("pc1").isNotNull()) \
        .select("sector_name", "pc1")
    # pc holds one row per sector (bounded by the rule table)
    return (cells.join(F.broadcast(pc), "sector_name")
            .filter(F.col("value") > 0).withColumn("y", safe_log("value")))


def _event_fit(cells: DataFrame, ys: list[str], exposure: str, with_se: bool = True):
    return fit_fixed_effects(cells, SERIES, "month", [], ys, exposure=exposure,
                             ref_period=REFERENCE_MONTH, correction="cr1", with_se=with_se)


def _path_rows(fit, outcome: int):
    out = []
    for i, name in enumerate(fit.names):
        if name.startswith("exposure:"):
            m = dt.date.fromisoformat(name.split(":", 1)[1])
            se = float(fit.se[i, outcome]) if fit.se is not None else None
            beta = float(fit.coef[i, outcome])
            out.append((m.strftime("%Y-%m"), None if np.isnan(beta) else beta,
                        None if se is None or np.isnan(se) else se))
    return out


@published()
def exposure_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly coefficients of log postings on pc1 around the reference month, with
    errors clustered by series (CR1 scaling). No row for the reference month."""
    return event_path(spark, event_fit(spark, data_dir))


def event_fit(spark: SparkSession, data_dir: str):
    """The event study of postings."""
    return _event_fit(event_cells(spark, data_dir), ["y"], "pc1")


def event_path(spark: SparkSession, fit) -> DataFrame:
    """The monthly coefficients of an event study."""
    rows = [(m, b, s, fit.n) for m, b, s in _path_rows(fit, 0)]
    return spark.createDataFrame(rows, "month string, beta double, se double, n long")


def event_study_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """95% band around each event-study coefficient."""
    es = exposure_event_study.compute(spark, data_dir)
    return confidence_band(es, "beta", "se", Z95).select("month", "beta", "lower", "upper")


def event_path_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain means of the event-study betas before and after the reference month."""
    return path_means(exposure_event_study.compute(spark, data_dir))


def path_means(path: DataFrame, beta: str = "beta") -> DataFrame:
    """Plain means of a path's coefficients on either side of the reference month."""
    ref = REFERENCE_MONTH.strftime("%Y-%m")
    return path.agg(F.avg(F.when(F.col("month") < ref, F.col(beta))).alias("pre_mean"),
                    F.avg(F.when(F.col("month") > ref, F.col(beta))).alias("post_mean"))


def exposure_partial_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the residual variation left by series and month effects that the
    exposure-by-month terms explain, on the event-study cells."""
    return explained_by_exposure(spark, _event_fit(event_cells(spark, data_dir), ["y"], "pc1", with_se=False))


def explained_by_exposure(spark: SparkSession, fit) -> DataFrame:
    """Sums of squares of an event study with and without its exposure terms, one row."""
    idx = [i for i, n in enumerate(fit.names) if not n.startswith("exposure:")]
    ssr_r = float(fit.ssr_of(idx)[0])
    ssr_f = float(fit.ssr[0])
    partial = (ssr_r - ssr_f) / ssr_r if ssr_r > 0 else None
    return spark.createDataFrame([(fit.n, ssr_r, ssr_f, float(partial) if partial is not None else None)],
                                 "n long, ssr_restricted double, ssr_full double, partial_r2 double")


def triple_difference_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined posting and share cells with log on-site, log remote and gap, and a
    flag for cells where any of them is undefined."""
    p = sa_monthly(spark, data_dir).select(*SERIES, "month", F.col("value").alias("total"))
    s = remote_share_monthly_panel(spark, data_dir).select(*SERIES, "month", "share")
    pc = sector_exposure_index.compute(spark, data_dir).filter(F.col("pc1").isNotNull()) \
        .select("sector_name", "pc1")
    cells = (p.join(s, SERIES + ["month"])
             .filter(F.col("month").between(F.lit(PANEL_START), F.lit(SHARE_PANEL_END)))
             .join(F.broadcast(pc), "sector_name"))  # one row per sector
    cells = decompose_share(cells)
    defined = (F.col("log_onsite").isNotNull() & F.col("log_remote").isNotNull()
               & F.col("gap").isNotNull())
    return cells.withColumn("defined", defined)


def triple_difference_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many joined cells were dropped because a log is undefined."""
    c = triple_difference_cells(spark, data_dir)
    return c.agg(F.count(F.lit(1)).alias("n_cells"),
                 F.count(F.when(~F.col("defined"), 1)).alias("n_dropped"))


def remote_triple_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event studies of log on-site, log remote and their gap on pc1 (z-scored
    again over the cells kept), one shared design, side by side per month."""
    cells = triple_difference_cells(spark, data_dir).filter(F.col("defined")) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fit = _event_fit(standardize(cells, ["pc1"]), ["log_onsite", "log_remote", "gap"], "z_pc1")
    finally:
        cells.unpersist()
    paths = [_path_rows(fit, l) for l in range(3)]
    rows = [(a[0], a[1], a[2], b[1], b[2], c[1], c[2]) for a, b, c in zip(*paths)]
    return spark.createDataFrame(
        rows, "month string, beta_onsite double, se_onsite double, beta_remote double, "
              "se_remote double, beta_gap double, se_gap double")


REGIME_FEATURES_SQL = f"""
WITH t AS ({TREATMENT_FEATURES_SQL}),
j AS (SELECT t.*, {', '.join(f's.{x}' for x in SOURCES)}
      FROM t LEFT JOIN ({WEIGHTED_SCORES_SQL}) s USING (sector_name)),
z AS (SELECT *, {', '.join(f"({x} - avg({x}) OVER ()) / nullif(stddev_samp({x}) OVER (), 0) AS z_{x}" for x in SOURCES)}
      FROM j),
m AS (SELECT *, ({' + '.join(f"coalesce(z_{x}, 0)" for x in POST_REGIME_SOURCES)}) /
                nullif({' + '.join(f"(z_{x} IS NOT NULL)::INT" for x in POST_REGIME_SOURCES)}, 0) AS mpost
      FROM z),
x AS (SELECT *, z_{PRE_REGIME_SOURCE} * (1 - post) + mpost * post AS x FROM m)
SELECT sector_name, region, obs_date, post, x, post * x + 0.0 AS post_x FROM x
"""

TRIPLE_DIFFERENCE_DROPS_SQL = f"""
WITH p AS ({SA_MONTHLY_SQL}), s AS ({SHARE_MONTHLY_PANEL_SQL}),
e AS (SELECT sector_name, pc1 FROM ({EXPOSURE_INDEX_SQL}) WHERE pc1 IS NOT NULL),
c AS (SELECT p.value AS total, s.share
      FROM p JOIN s USING (sector_name, region, month) JOIN e USING (sector_name)
      WHERE month BETWEEN DATE '2021-01-01' AND DATE '2026-05-01')
SELECT count(*) AS n_cells,
       count(*) FILTER (WHERE NOT (total * (1 - share / 100) > 0 AND total * share / 100 > 0)) AS n_dropped
FROM c
"""
