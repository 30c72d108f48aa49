"""Tests and summaries of the fixed-effects models and event studies.

Each job fits its models once and returns a few rows made from the fits: coefficients with
t, p and intervals, fit statistics, joint tests of the months before the event, and one
summary of all event studies.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.tdist import chi2_sf, f_sf, t_quantile, t_two_sided_p
from panelspark.operators.absorb import FixedEffectsFit, fit_fixed_effects, fit_without_each
from panelspark.operators.stats import standardize
from panelspark.plans.dates import REFERENCE_MONTH
from panelspark.plans.exposure import sector_exposure_index
from panelspark.plans.models import GROUPED, event_cells, exposure_cells, triple_difference_cells
from panelspark.plans.postings import SERIES
from panelspark.session import materialize
from panelspark.sources.tables import read_table

LOG = logging.getLogger(__name__)
EXPOSURE_REGRESSORS = ["post", "x", "post_x"]


def _number(value: float | None) -> float | None:
    """A plain float; NULL for what is missing or not finite."""
    return float(value) if value is not None and math.isfinite(value) else None


def _effects(fit: FixedEffectsFit) -> list[int]:
    """The columns of the period effects."""
    return [i for i, name in enumerate(fit.names) if name.startswith("period:")]


def _coefficient_rows(model: str, fit: FixedEffectsFit) -> Iterator[tuple]:
    """Test of every row-level regressor of a fit, NULL where the rows don't determine it."""
    left = fit.n - fit.k_params
    groups = fit.n_entities
    for i, name in enumerate(fit.design.xs):
        coef, se = _number(fit.coef[i, 0]), _number(fit.se[i, 0])
        if coef is None or se is None:
            yield (model, name, *[None] * 7)
            continue
        t = coef / se if se > 0 else None
        p = _number(t_two_sided_p(t, left)) if t is not None else None
        reach = se * t_quantile(0.975, left)
        event = se * math.sqrt(groups / (groups - 1) * (fit.n - 1) / fit.n) if groups > 1 else None
        yield model, name, coef, se, t, None if p is None else round(p, 6), _number(coef - reach), _number(coef + reach), event


def posting_twfe_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error, t, p and 95% interval of each coefficient of the base and the exposure model.

    Student t with N-K degrees of freedom. ``se_event_scale`` is the error under the scaling
    that the event studies use, so that both kinds of model can be compared.
    """
    cells = exposure_cells(spark, data_dir)
    fit = lambda rows, xs: fit_fixed_effects(rows, SERIES, "iso_week", xs, ["value"], grouped=GROUPED)
    out = [*_coefficient_rows("base", fit(cells, ["post"])),
           *_coefficient_rows("exposure", fit(cells.where("x is not null"), EXPOSURE_REGRESSORS))]
    return spark.createDataFrame(out, "model string, regressor string, coef double, se double, t double, p double, "
                                      "ci_low double, ci_high double, se_event_scale double")


def _moments(rows: DataFrame, cols: list[str], count: str | None = None, spread: str | None = None) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of rows, means and population covariances of the columns.

    Rows may stand for ``count`` rows each, over which the first column varies by ``spread``.
    """
    n = F.col(count) if count else F.lit(1)
    total, *means = rows.agg(F.sum(n), *[F.sum(n * F.col(c)) / F.sum(n) for c in cols]).first()
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    off = [F.col(c) - F.lit(m) for c, m in zip(cols, means)]
    got = rows.agg(*[F.sum(n * off[i] * off[j]) / F.sum(n) for i, j in pairs], F.sum(n * F.col(spread)) / F.sum(n) if spread else F.lit(0.0)).first()
    cov = np.zeros((len(cols), len(cols)))
    for (i, j), value in zip(pairs, got):
        cov[i, j] = cov[j, i] = np.nan if value is None else value
    cov[0, 0] += got[-1] or 0.0
    return total, np.array(means, float), cov


def _explained(moments: tuple[int, np.ndarray, np.ndarray], slopes: np.ndarray) -> float | None:
    """1 - sum (v - u'b)^2 / sum v^2, where v is the first column and u the others."""
    _, mean, cov = moments
    weights = np.concatenate([[1.0], -slopes])
    total = cov[0, 0] + mean[0] ** 2
    return 1 - (weights @ cov @ weights + (weights @ mean) ** 2) / total if total > 0 else None


def exposure_model_fit_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit statistics of the exposure model, one row.

    ``r2`` compares with series and week effects alone. ``r2_within``, ``r2_between`` and
    ``r2_overall`` apply the slopes, without effects or intercept, to deviations from series
    means, to the series means and to the plain rows. ``f`` tests the slopes, ``f_robust``
    does so with errors clustered by series, and ``f_pool`` tests all effects together.
    """
    cols = ["value", *EXPOSURE_REGRESSORS]
    rows = exposure_cells(spark, data_dir).where("x is not null")
    fit = fit_fixed_effects(rows, SERIES, "iso_week", EXPOSURE_REGRESSORS, ["value"], grouped=GROUPED)
    plain = _moments(rows, cols, *GROUPED)
    means = _moments(rows.groupBy(*SERIES).agg(*[(F.sum(F.col("n") * F.col(c)) / F.sum("n")).alias(c) for c in cols]), cols)
    q, n, ssr = len(EXPOSURE_REGRESSORS), fit.n, float(fit.ssr[0])
    left, effects = n - fit.k_params, fit.n_entities + fit.n_periods - 2
    b = fit.coef[:q, 0]
    alone = float(fit.ssr_of(_effects(fit))[0])
    r2 = 1 - ssr / alone if alone > 0 else None
    within = 1 - (fit.yy[0] - 2 * b @ fit.rhs[:q, 0] + b @ fit.normal[:q, :q] @ b) / fit.yy[0] if fit.yy[0] > 0 else None
    cov = plain[2]
    pooled = n * (cov[0, 0] - cov[0, 1:] @ np.linalg.pinv(cov[1:, 1:], hermitian=True) @ cov[1:, 0])
    f = (r2 / q) / ((1 - r2) / left) if r2 is not None and r2 < 1 else None
    robust = float(b @ np.linalg.pinv(fit.cov[0][:q, :q], hermitian=True) @ b / q) if np.isfinite(b).all() else None
    pool = ((pooled - ssr) / effects) / (ssr / left) if ssr > 0 else None
    tail = lambda value, df: None if value is None else round(f_sf(value, df, left), 6)
    row = [r2, within, _explained(means, b), _explained(plain, b),
           -n / 2 * (math.log(2 * math.pi * ssr / n) + 1) if ssr > 0 else None,
           f, tail(f, q), robust, tail(robust, q), pool, tail(pool, effects)]
    return spark.createDataFrame(
        [(n, fit.n_entities, fit.n_periods, *map(_number, row))],
        "n long, n_series long, n_weeks long, r2 double, r2_within double, r2_between double, r2_overall double, "
        "loglik double, f double, p_f double, f_robust double, p_robust double, f_pool double, p_pool double")


def _event_studies(spark: SparkSession, data_dir: str) -> Iterator[tuple[str, int, FixedEffectsFit, tuple]]:
    """Name, place among its fit's outcomes, fit and sample of each of the four event studies."""
    postings = event_cells(spark, data_dir)
    shares = triple_difference_cells(spark, data_dir).where("defined")
    for cells, exposure, outcomes in [(postings, "pc1", {"postings": "y"}),
                                      (shares, "z_pc1", {"onsite": "log_onsite", "remote": "log_remote", "gap": "gap"})]:
        cells = cells.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            rows = standardize(cells, ["pc1"]) if exposure == "z_pc1" else cells
            fit = fit_fixed_effects(rows, SERIES, "month", [], list(outcomes.values()), exposure=exposure,
                                    ref_period=REFERENCE_MONTH, correction="cr1")
            month = lambda m: F.date_format(m, "yyyy-MM")
            sample = tuple(cells.agg(F.countDistinct("sector_name"), month(F.min("month")), month(F.max("month"))).first())
        finally:
            cells.unpersist()
        for place, name in enumerate(outcomes):
            yield name, place, fit, sample


def _months(fit: FixedEffectsFit, place: int, before: bool) -> list[int]:
    """Columns of the determined exposure terms on one side of the reference month."""
    reference = REFERENCE_MONTH.isoformat()
    return [i for i, name in enumerate(fit.names) if name.startswith("exposure:")
            and (name.removeprefix("exposure:") < reference) == before and math.isfinite(fit.coef[i, place])]


def path_mean(fit: FixedEffectsFit, place: int, before: bool) -> float | None:
    """Plain mean of an outcome's determined coefficients on one side of the reference month."""
    at = _months(fit, place, before)
    return float(fit.coef[at, place].mean()) if at else None


def event_study_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample, mean coefficients before and after the reference month, and partial
    R-squared of the event studies of postings, on-site and remote postings and their gap.

    The summary is written to the shared state folder and read back.
    """
    out = []
    for name, place, fit, (sectors, first, last) in _event_studies(spark, data_dir):
        alone = float(fit.ssr_of(_effects(fit))[place])
        out.append((name, fit.n, fit.n_entities, sectors, first, last, path_mean(fit, place, True),
                    path_mean(fit, place, False), float((alone - fit.ssr[place]) / alone) if alone > 0 else None))
    report = spark.createDataFrame(out, "outcome string, n_cells long, n_series long, n_sectors long, first_month string, "
                                        "last_month string, pre_mean double, post_mean double, partial_r2 double")
    return materialize(spark, report, "event-study-report")


def pretrend_statistic(fit: FixedEffectsFit, place: int) -> tuple[float | None, int]:
    """Wald statistic of an outcome's coefficients before the reference month, and their number.

    None where their covariance is singular, as it is with no more series than months.
    """
    at = _months(fit, place, True)
    if not at or fit.n_entities <= len(at):
        return None, len(at)
    b, v = fit.coef[at, place], fit.cov[place][np.ix_(at, at)]
    scale = np.sqrt(np.diag(v))
    unit = v / np.outer(scale, scale) if (scale > 0).all() else None
    if unit is None or np.linalg.matrix_rank(unit, tol=1e-10, hermitian=True) < len(at):
        return None, len(at)
    return float((b / scale) @ np.linalg.solve(unit, b / scale)), len(at)


def event_study_pretrend_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joint test that exposed sectors did not move differently before the event, for each event study.

    Wald statistic with errors clustered by series, against chi-square.
    """
    out = []
    for name, place, fit, _ in _event_studies(spark, data_dir):
        wald, months = pretrend_statistic(fit, place)
        out.append((name, fit.n_entities, months, wald, None if wald is None else round(chi2_sf(wald, months), 6)))
    return spark.createDataFrame(out, "outcome string, n_series long, n_months long, wald double, p double")


def event_study_leave_one_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the event study of postings rests on any one sector: it is fitted again without each in turn.

    One row per sector left out, with the mean coefficients before and after the reference
    month, and how far the latter moves from the fit on all cells. Coefficients that the
    remaining cells don't determine are skipped.
    """
    whole, without = fit_without_each(event_cells(spark, data_dir), SERIES, "sector_name", "month", ["y"], "pc1", REFERENCE_MONTH)
    after, out = path_mean(whole, 0, False), []
    for sector, fit in without.items():
        post = path_mean(fit, 0, False)
        out.append((sector, fit.n, path_mean(fit, 0, True), post, None if post is None or after is None else post - after))
    return spark.createDataFrame(out, "sector_name string, n long, pre_mean double, post_mean double, post_shift double")


def exposure_event_study_unbalanced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event study of log monthly posting counts on pc1 where many cells are missing.

    Series that start late, end early or pause stay in, and nothing is filled. The path is
    written to the shared state folder; how far the residual sums are from 0 is logged.
    """
    index = sector_exposure_index.compute(spark, data_dir).where("pc1 is not null").select("sector_name", "pc1")
    cells = (read_table(spark, data_dir, "posting_counts").where("n_postings > 0")
             .select("sector_name", "area", "month", F.log("n_postings").alias("y")).distinct()
             .join(F.broadcast(index), "sector_name")  # one row per sector
             .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        fit = fit_fixed_effects(cells, ["sector_name", "area"], "month", [], ["y"], exposure="pc1",
                                ref_period=REFERENCE_MONTH, correction="cr1")
        present = {r["month"].isoformat(): r["count"] for r in cells.groupBy("month").count().collect()}
    finally:
        cells.unpersist()
    known = np.nan_to_num(fit.solution[:, 0])
    rest = np.abs(fit.rhs[:, 0] - fit.normal @ known)
    months = _effects(fit)
    LOG.info("largest residual sum: %.3g per month, %.3g per month weighted by exposure; series means are removed exactly",
             rest[months].max(initial=0), np.delete(rest, months).max(initial=0))
    path = []
    for i, name in enumerate(fit.names):
        if name.startswith("exposure:"):
            month = name.removeprefix("exposure:")
            path.append((month[:7], _number(fit.coef[i, 0]), _number(fit.se[i, 0]), present[month], fit.n_entities - present[month]))
    out = spark.createDataFrame(path, "month string, beta double, se double, n_series long, n_missing long")
    return materialize(spark, out, "unbalanced-event-study")
