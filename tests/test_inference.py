"""Tests and summaries of the models against dense regressions of the same rows."""

import datetime as dt
import math
import shutil

import numpy as np
import pandas as pd
import pytest

from panelspark.functions.tdist import chi2_sf
from panelspark.operators.absorb import fit_fixed_effects
from panelspark.operators.stats import standardize
from panelspark.plans import deliveries, inference, models
from panelspark.plans.dates import REFERENCE_MONTH
from panelspark.plans.exposure import SOURCES, sector_exposure_index
from panelspark.plans.postings import treatment_rows
from panelspark.sources.tables import SCHEMAS, read_table
from tests.dense import dense_fit

SERIES = ["sector_name", "region"]
XS = ["post", "x", "post_x"]


@pytest.fixture(scope="module")
def exposure_rows(spark, sf001):
    rows = treatment_rows(spark, sf001).toPandas()
    scores = sector_exposure_index(spark, sf001).toPandas().set_index("sector_name")
    z = {}
    for source in SOURCES:
        own = rows.sector_name.map(scores[source])
        z[source] = (own - own.mean()) / own.std()
    later = pd.DataFrame({s: z[s] for s in models.POST_REGIME_SOURCES}).mean(axis=1)
    rows["x"] = z[models.PRE_REGIME_SOURCE].where(rows.post == 0, later).where(z[models.PRE_REGIME_SOURCE].notna() & later.notna())
    rows["post_x"] = rows.post * rows.x
    return rows.dropna(subset="x")


def test_exposure_model_coefficients_match_dense(spark, sf001, exposure_rows):
    names, beta, se, ssr, n, k = dense_fit(exposure_rows, SERIES, "iso_week", XS, "value", correction="panel")
    model = models.posting_twfe_exposure(spark, sf001).toPandas()
    np.testing.assert_allclose(model.coef, beta[:3], rtol=1e-8)
    np.testing.assert_allclose(model.se, se[:3], rtol=1e-8)
    tests = inference.posting_twfe_inference(spark, sf001).toPandas().set_index(["model", "regressor"])
    assert len(tests) == 4
    for i, x in enumerate(XS):
        got = tests.loc[("exposure", x)]
        assert got.t == pytest.approx(beta[i] / se[i], rel=1e-7)
        assert (got.ci_low + got.ci_high) / 2 == pytest.approx(beta[i], rel=1e-7)
        assert 1.9 < (got.ci_high - beta[i]) / se[i] < 2.1
        groups = exposure_rows[SERIES].drop_duplicates().shape[0]
        assert got.se_event_scale == pytest.approx(se[i] * math.sqrt(groups / (groups - 1) * (n - 1) / n), rel=1e-7)


def test_exposure_model_fit_statistics_match_dense(spark, sf001, exposure_rows):
    rows = exposure_rows
    names, beta, se, ssr, n, k = dense_fit(rows, SERIES, "iso_week", XS, "value", correction="panel")
    alone = dense_fit(rows, SERIES, "iso_week", [], "value", correction="panel")[3]
    u, v = rows[XS].to_numpy(float), rows.value.to_numpy(float)
    means = rows.groupby(SERIES)[["value", *XS]].transform("mean").to_numpy(float)
    one = rows.groupby(SERIES)[["value", *XS]].mean().to_numpy(float)
    share = lambda v, u: 1 - ((v - u @ beta[:3]) ** 2).sum() / (v ** 2).sum()
    design = np.column_stack([np.ones(n), u])
    pooled = ((v - design @ np.linalg.lstsq(design, v, rcond=None)[0]) ** 2).sum()
    got = inference.exposure_model_fit_stats(spark, sf001).first()
    assert got.n == n and got.n_series == len(one)
    assert got.r2 == pytest.approx(1 - ssr / alone, rel=1e-6)
    assert got.r2_within == pytest.approx(share(v - means[:, 0], u - means[:, 1:]), rel=1e-6)
    assert got.r2_between == pytest.approx(share(one[:, 0], one[:, 1:]), rel=1e-6)
    assert got.r2_overall == pytest.approx(share(v, u), rel=1e-6)
    effects = got.n_series + got.n_weeks - 2
    assert got.f_pool == pytest.approx(((pooled - ssr) / effects) / (ssr / (n - k)), rel=1e-6)


def test_report_and_triple_difference_match_dense(spark, sf001):
    cells = standardize(models.triple_difference_cells(spark, sf001).where("defined"), ["pc1"]).toPandas()
    paths = models.remote_triple_difference(spark, sf001).toPandas().set_index("month")
    report = inference.event_study_report(spark, sf001).toPandas().set_index("outcome")
    assert set(report.index) == {"postings", "onsite", "remote", "gap"}
    for name, y in [("onsite", "log_onsite"), ("remote", "log_remote"), ("gap", "gap")]:
        names, beta, se, ssr, n, k = dense_fit(cells, SERIES, "month", [], y, exposure="z_pc1", ref=REFERENCE_MONTH)
        alone = dense_fit(cells, SERIES, "month", [], y)[3]
        want = {m[9:16]: (b, s) for m, b, s in zip(names, beta, se) if m.startswith("exposure:")}
        for month, (b, s) in want.items():
            assert paths.loc[month, f"beta_{name}"] == pytest.approx(b, abs=1e-8)
            assert paths.loc[month, f"se_{name}"] == pytest.approx(s, abs=1e-8)
        row = report.loc[name]
        assert row.pre_mean == pytest.approx(np.mean([b for m, (b, _) in want.items() if m < "2022-11"]), abs=1e-8)
        assert row.partial_r2 == pytest.approx((alone - ssr) / alone, abs=1e-8) and row.n_cells == n


def test_pretrend_statistic_is_null_with_few_series(spark, sf001):
    for row in inference.event_study_pretrend_test(spark, sf001).collect():
        if row.n_series <= row.n_months:
            assert row.wald is None and row.p is None
        else:
            assert row.wald is None or (row.wald >= 0 and 0 <= row.p <= 1)


def made_up_cells(seed=1, regions=12):
    """Monthly cells of more series than months; the sectors' exposure matters from 2023 on."""
    rng = np.random.default_rng(seed)
    months = [dt.date(2022, m, 1) for m in range(7, 13)] + [dt.date(2023, m, 1) for m in range(1, 5)]
    return pd.DataFrame([
        (f"sector {s}", f"r{r}", m, rng.normal() * 0.1 + s * (m.year == 2023), float(s) - 1.5)
        for s in range(4) for r in range(regions) for m in months if rng.random() > 0.1 or m == REFERENCE_MONTH],
        columns=["sector_name", "region", "month", "y", "pc1"])


def test_pretrend_statistic_matches_dense(spark):
    cells = made_up_cells()
    fit = fit_fixed_effects(spark.createDataFrame(cells), SERIES, "month", [], ["y"], exposure="pc1", ref_period=REFERENCE_MONTH, correction="cr1")
    wald, months = inference.pretrend_statistic(fit, 0)
    # the same from a regression on dummy columns
    x = pd.get_dummies(cells[SERIES].agg("|".join, axis=1), dtype=float)
    for m in sorted(cells.month.unique()):
        if m != REFERENCE_MONTH:
            x[f"period {m}"] = (cells.month == m).astype(float)
            x[f"exposure {m}"] = (cells.month == m) * cells.pc1
    inverse = np.linalg.inv(x.T.to_numpy() @ x.to_numpy())
    beta = inverse @ x.T.to_numpy() @ cells.y.to_numpy()
    left = (x.mul(cells.y - x.to_numpy() @ beta, axis=0)).groupby([cells.sector_name, cells.region]).sum().to_numpy()
    n, k, g = len(cells), x.shape[1], len(left)
    cov = g / (g - 1) * (n - 1) / (n - k) * inverse @ left.T @ left @ inverse
    at = [i for i, c in enumerate(x) if c.startswith("exposure 2022") and c < f"exposure {REFERENCE_MONTH}"]
    assert months == len(at) == 4
    assert wald == pytest.approx(beta[at] @ np.linalg.solve(cov[np.ix_(at, at)], beta[at]), rel=1e-6)


def test_event_study_without_each_sector(spark, sf001):
    cells = models.event_cells(spark, sf001).toPandas()
    mean = lambda fit, after: np.mean([b for m, b in zip(fit[0], fit[1]) if m.startswith("exposure:") and (m[9:16] > "2022-11") == after])
    refit = lambda rows: dense_fit(rows, SERIES, "month", [], "y", exposure="pc1", ref=REFERENCE_MONTH)
    whole, got = refit(cells), {r.sector_name: r for r in inference.event_study_leave_one_out(spark, sf001).collect()}
    assert set(got) == set(cells.sector_name)
    checked = 0
    for sector in sorted(got)[:6]:
        rest = cells[cells.sector_name != sector]
        assert got[sector].n == len(rest)
        if rest.groupby("month").pc1.nunique().min() > 1 and got[sector].pre_mean is not None:
            fit = refit(rest)
            assert (got[sector].pre_mean, got[sector].post_mean) == pytest.approx((mean(fit, False), mean(fit, True)), abs=1e-7)
            assert got[sector].post_shift == pytest.approx(mean(fit, True) - mean(whole, True), abs=1e-7)
            checked += 1
    assert checked > 0


def test_models_of_an_empty_feed(spark, sf001, tmp_path):
    for name in SCHEMAS:
        if name in ("posting_index", "remote_share"):
            spark.createDataFrame([], SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
        else:
            shutil.copyfile(f"{sf001}/{name}.parquet", tmp_path / f"{name}.parquet")
    data = str(tmp_path)
    assert tuple(models.posting_twfe(spark, data).first()) == (0, 0, *[None] * 5)
    assert {r.coef for r in inference.posting_twfe_inference(spark, data).collect()} == {None}
    assert tuple(models.event_path_summary(spark, data).first()) == (None, None)
    assert {(r.n_cells, r.pre_mean, r.partial_r2) for r in inference.event_study_report(spark, data).collect()} == {(0, None, None)}
    assert inference.event_study_leave_one_out(spark, data).count() == 0


def test_chi_square_tails():
    assert chi2_sf(3.841458821, 1) == pytest.approx(0.05, abs=1e-9)
    assert chi2_sf(11.07049769, 5) == pytest.approx(0.05, abs=1e-9)
    assert chi2_sf(18.30703805, 10) == pytest.approx(0.05, abs=1e-9)


def test_unbalanced_counts_match_dense(spark, sf001):
    index = sector_exposure_index(spark, sf001).where("pc1 is not null").select("sector_name", "pc1").toPandas()
    counts = read_table(spark, sf001, "posting_counts").where("n_postings > 0").distinct().toPandas().merge(index, on="sector_name")
    counts["y"] = np.log(counts.n_postings.astype(float))
    names, beta, se, *_ = dense_fit(counts, ["sector_name", "area"], "month", [], "y", exposure="pc1", ref=REFERENCE_MONTH)
    want = {m[9:16]: (b, s) for m, b, s in zip(names, beta, se) if m.startswith("exposure:")}
    got = inference.exposure_event_study_unbalanced(spark, sf001).collect()
    assert len(got) == len(want)
    for row in got:
        if row.beta is not None:
            assert (row.beta, row.se) == pytest.approx(want[row.month], abs=1e-7)
    assert any(row.beta is not None for row in got)


def test_history_grows_by_deliveries_and_reruns_change_nothing(spark, sf001):
    rows = read_table(spark, sf001, "posting_index")
    whole = deliveries.posting_versions(rows)
    early = deliveries.posting_versions(rows.where("published_at < '2023-01-01'"))
    grown = deliveries.posting_versions(rows.where("published_at >= '2022-06-01'"), early)
    again = deliveries.posting_versions(rows.where("published_at >= '2022-06-01'"), grown)
    for other in (grown, again):
        assert whole.count() == other.count() == whole.intersect(other).count()
