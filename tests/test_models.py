"""Model jobs on the sf0.01 tables against dense regressions of the same rows."""

import numpy as np
import pytest

from panelspark.plans import models
from panelspark.plans.dates import REFERENCE_MONTH
from panelspark.plans.postings import treatment_rows
from tests.dense import dense_fit


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_event_study_matches_dense(spark, data_root, scale):
    sf01 = f"{data_root}/{scale}"
    cells = models.event_cells(spark, sf01).toPandas()
    names, beta, se, ssr, n, k = dense_fit(cells, ["sector_name", "region"], "month", [], "y",
                                           exposure="pc1", ref=REFERENCE_MONTH)
    es = models.exposure_event_study(spark, sf01).toPandas()
    want = {nm.split(":")[1][:7]: (b, s) for nm, b, s in zip(names, beta, se) if nm.startswith("exposure:")}
    assert len(es) == len(want) and "2022-11" not in set(es.month)
    for row in es.itertuples():
        b, s = want[row.month]
        assert abs(row.beta - b) < 1e-9 and abs(row.se - s) < 1e-9 and row.n == n


def test_partial_r2_matches_dense(spark, sf01):
    cells = models.event_cells(spark, sf01).toPandas()
    full = dense_fit(cells, ["sector_name", "region"], "month", [], "y", exposure="pc1",
                     ref=REFERENCE_MONTH)
    restricted = dense_fit(cells, ["sector_name", "region"], "month", [], "y")
    got = models.exposure_partial_r2(spark, sf01).collect()[0]
    assert abs(got.ssr_full - full[3]) < 1e-8 and abs(got.ssr_restricted - restricted[3]) < 1e-8
    assert abs(got.partial_r2 - (restricted[3] - full[3]) / restricted[3]) < 1e-10


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_twfe_matches_dense(spark, data_root, scale):
    sf01 = f"{data_root}/{scale}"
    rows = treatment_rows(spark, sf01).toPandas()
    names, beta, se, ssr, n, k = dense_fit(rows, ["sector_name", "region"], "iso_week", ["post"],
                                           "value", correction="panel")
    got = models.posting_twfe(spark, sf01).collect()[0]
    assert got.n == n and abs(got.coef - beta[0]) < 1e-9 and abs(got.se - se[0]) < 1e-9
    assert abs(got.ci_high - got.ci_low - 2 * 1.96 * got.se) < 1e-12


def test_triple_difference_gap_is_difference(spark, sf01):
    td = models.remote_triple_difference(spark, sf01).toPandas()
    np.testing.assert_allclose(td.beta_gap, td.beta_remote - td.beta_onsite, atol=1e-10)


def test_path_summary_and_bands(spark, sf01):
    es = models.exposure_event_study(spark, sf01).toPandas()
    s = models.event_path_summary(spark, sf01).collect()[0]
    assert abs(s.pre_mean - es[es.month < "2022-11"].beta.mean()) < 1e-12
    assert abs(s.post_mean - es[es.month > "2022-11"].beta.mean()) < 1e-12
    b = models.event_study_bands(spark, sf01).toPandas().sort_values("month")
    np.testing.assert_allclose(b.upper - b.beta, 1.96 * es.sort_values("month").se.to_numpy(), atol=1e-12)


def test_twfe_fit_stats_match_dense(spark, sf01):
    from panelspark.functions.tdist import f_sf
    rows = treatment_rows(spark, sf01).toPandas()
    ent = ["sector_name", "region"]
    full = dense_fit(rows, ent, "iso_week", ["post"], "value", correction="panel")
    effects = dense_fit(rows, ent, "iso_week", [], "value", correction="panel")
    X = np.column_stack([np.ones(len(rows)), rows.post.to_numpy(float)])
    e = rows.value.to_numpy() - X @ np.linalg.lstsq(X, rows.value.to_numpy(), rcond=None)[0]
    got = models.posting_twfe_fit_stats(spark, sf01).collect()[0]
    ssr, n, k = full[3], full[4], full[5]
    assert got.n == n and got.k_params == k and got.df_resid == n - k
    assert abs(got.r2 - (1 - ssr / effects[3])) < 1e-9
    assert abs(got.f_robust - (full[1][0] / full[2][0]) ** 2) < 1e-6
    groups = rows[ent].drop_duplicates().shape[0] + rows.iso_week.nunique() - 2
    f_pool = ((e @ e - ssr) / groups) / (ssr / (n - k))
    assert abs(got.f_pool - f_pool) / f_pool < 1e-9
    assert abs(f_sf(4.964602743, 1, 10) - 0.05) < 1e-8
    b = full[1][0]
    means = rows.groupby(ent)[["value", "post"]].mean()
    r2b = 1 - ((means.value - b * means.post) ** 2).sum() / (means.value ** 2).sum()
    r2o = 1 - ((rows.value - b * rows.post) ** 2).sum() / (rows.value ** 2).sum()
    assert abs(got.r2_between - r2b) < 1e-9 and abs(got.r2_overall - r2o) < 1e-9
    assert abs(got.f - got.r2 / ((1 - got.r2) / got.df_resid)) < 1e-6


def test_twfe_exposure_partial_r2_uses_both_samples(spark, sf01):
    out = models.posting_twfe_exposure(spark, sf01).toPandas()
    assert list(out.regressor) == ["post", "x", "post_x"]
    assert out.partial_r2.nunique() == 1


def test_twfe_exposure_common_sample(spark, sf001):
    a = models.posting_twfe_exposure(spark, sf001).toPandas()
    b = models.posting_twfe_exposure(spark, sf001, common_sample=True).toPandas()
    np.testing.assert_allclose(a.coef, b.coef)
    assert (b.partial_r2 >= 0).all() and b.partial_r2.nunique() == 1
