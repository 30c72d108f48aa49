"""The fixed-effects solver against dense dummy-variable regressions."""

import numpy as np
import pandas as pd

from panelspark.operators.absorb import fit_fixed_effects, fit_without_each
from tests.dense import dense_fit


def _panel(seed=3, G=14, T=8, ref=3):
    rng = np.random.default_rng(seed)
    z = rng.normal(size=G)
    rows = []
    for g in range(G):
        for t in range(T):
            if rng.random() < 0.25 and t != ref:
                continue  # unbalanced: some cells are missing
            for _ in range(int(rng.integers(1, 4))):  # repeated (entity, period) rows
                x1, x2 = rng.normal(), rng.normal() + 0.2 * g
                y = 0.4 * x1 - 0.2 * x2 + 0.3 * g + 0.1 * t + z[g] * (t == 6) + rng.normal()
                rows.append((f"s{g}", "r1" if g % 2 else "r2", t, x1, x2, y, float(z[g])))
    return pd.DataFrame(rows, columns=["sector", "region", "t", "x1", "x2", "y", "z"])


def test_row_regressors_match_dense(spark):
    pdf = _panel()
    fit = fit_fixed_effects(spark.createDataFrame(pdf), ["sector", "region"], "t", ["x1", "x2"],
                            ["y"], correction="panel")
    names, beta, se, ssr, n, k = dense_fit(pdf, ["sector", "region"], "t", ["x1", "x2"], "y",
                                           correction="panel")
    assert fit.names == names
    np.testing.assert_allclose(fit.coef[:, 0], beta, atol=1e-10)
    np.testing.assert_allclose(fit.se[:, 0], se, atol=1e-10)
    assert abs(fit.ssr[0] - ssr) < 1e-8 and fit.n == n and fit.k_params == k


def test_exposure_interactions_match_dense(spark):
    pdf = _panel(seed=7)
    fit = fit_fixed_effects(spark.createDataFrame(pdf), ["sector", "region"], "t", ["x1"],
                            ["y"], exposure="z", ref_period=3, correction="cr1")
    names, beta, se, ssr, n, k = dense_fit(pdf, ["sector", "region"], "t", ["x1"], "y",
                                           exposure="z", ref=3, correction="cr1")
    assert fit.names == names
    np.testing.assert_allclose(fit.coef[:, 0], beta, atol=1e-10)
    np.testing.assert_allclose(fit.se[:, 0], se, atol=1e-10)
    assert abs(fit.ssr[0] - ssr) < 1e-8 and fit.k_params == k


def test_invariant_to_entity_and_period_constants(spark):
    pdf = _panel(seed=11)
    shifted = pdf.copy()
    shifted["y"] = shifted["y"] + shifted["sector"].str[1:].astype(int) * 5.0 + shifted["t"] * 2.0
    a = fit_fixed_effects(spark.createDataFrame(pdf), ["sector"], "t", [], ["y"], exposure="z",
                          ref_period=3, correction="cr1")
    b = fit_fixed_effects(spark.createDataFrame(shifted).repartition(3), ["sector"], "t", [], ["y"],
                          exposure="z", ref_period=3, correction="cr1")
    ia = [i for i, n in enumerate(a.names) if n.startswith("exposure:")]
    np.testing.assert_allclose(a.coef[ia, 0], b.coef[ia, 0], atol=1e-9)
    np.testing.assert_allclose(a.se[ia, 0], b.se[ia, 0], atol=1e-9)


def test_exposure_terms_without_a_reference_period_are_undetermined(spark):
    pdf = _panel(seed=5)
    pdf = pdf[pdf.t != 3]
    fit = fit_fixed_effects(spark.createDataFrame(pdf), ["sector"], "t", ["x1"], ["y"], exposure="z", ref_period=3, correction="cr1")
    terms = [i for i, name in enumerate(fit.names) if name.startswith("exposure:")]
    assert len(terms) == 7 and np.isnan(fit.coef[terms]).all() and np.isnan(fit.se[terms]).all() and np.isfinite(fit.coef[0, 0])


def test_fits_without_errors_or_rows(spark):
    pdf = _panel(seed=5)
    one = fit_fixed_effects(spark.createDataFrame(pdf[pdf.sector == "s1"]), ["sector"], "t", ["x1"], ["y"], correction="cr1")
    assert np.isfinite(one.coef[0, 0]) and np.isnan(one.se).all()  # a single cluster has no error
    tight = spark.createDataFrame([("a", 0, 1.0, 2.0), ("a", 1, 2.0, 3.0)], "sector string, t int, x1 double, y double")
    assert np.isnan(fit_fixed_effects(tight, ["sector"], "t", ["x1"], ["y"]).se).all()  # as many coefficients as rows
    none = fit_fixed_effects(spark.createDataFrame(pdf).limit(0), ["sector"], "t", ["x1"], ["y"], exposure="z", ref_period=3)
    assert none.n == none.n_entities == 0 and np.isnan(none.coef).all() and np.isnan(none.se).all()


def test_fits_without_each_group_equal_refits(spark):
    pdf = _panel(seed=23)
    pdf = pd.concat([pdf, pdf[pdf.sector == "s2"].head(1).assign(t=11)])  # a period that only one sector has
    rows = spark.createDataFrame(pdf).repartition(5)
    entity = ["sector", "region"]
    whole, without = fit_without_each(rows, entity, "sector", "t", ["y"], "z", 3)
    assert set(without) == set(pdf.sector)
    for name, fit in [(None, whole), *without.items()]:
        part = pdf[pdf.sector != name]
        names, beta, _, ssr, n, _ = dense_fit(part, entity, "t", [], "y", exposure="z", ref=3)
        assert fit.n == n and abs(fit.ssr[0] - ssr) < 1e-7
        for column, value in zip(fit.names, fit.coef[:, 0]):
            if column == "exposure:11":
                assert np.isnan(value)  # one sector at most
            elif column.startswith("exposure:"):
                assert abs(value - beta[names.index(column)]) < 1e-8


def test_small_batches_give_the_same_fit(spark):
    pdf = _panel(seed=21)
    fit = lambda rows: fit_fixed_effects(rows, ["sector"], "t", ["x1"], ["y"], exposure="z", ref_period=3, correction="cr1")
    whole = fit(spark.createDataFrame(pdf))
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "5")  # fewer rows than an entity has cells
    try:
        small = fit(spark.createDataFrame(pdf).repartition(2))
    finally:
        spark.conf.set(size, before)
    np.testing.assert_allclose(small.coef, whole.coef, atol=1e-10)
    np.testing.assert_allclose(small.se, whole.se, atol=1e-10)
    assert small.n == whole.n and small.n_entities == whole.n_entities


def test_large_common_level_keeps_the_residuals(spark):
    pdf = _panel(seed=13)
    fit = lambda rows: fit_fixed_effects(spark.createDataFrame(rows), ["sector"], "t", ["x1"], ["y"])
    plain, raised = fit(pdf), fit(pdf.assign(y=pdf.y + 1e8))
    assert abs(raised.ssr[0] / plain.ssr[0] - 1) < 1e-6
    np.testing.assert_allclose(raised.coef, plain.coef, atol=1e-6)


def test_terms_that_stand_in_for_each_other_are_null(spark):
    pdf = _panel(seed=17)
    pdf["x2"] = 2 * pdf.x1
    fit = fit_fixed_effects(spark.createDataFrame(pdf), ["sector"], "t", ["x1", "x2"], ["y"])
    assert np.isnan(fit.coef[:2, 0]).all() and np.isfinite(fit.coef[2:, 0]).all()


def test_unidentified_exposure_term_is_null_and_others_unchanged(spark):
    pdf = _panel(seed=31)
    lone = pdf[pdf.sector == "s0"].head(2).copy()
    lone["t"] = 9                                   # a period only one entity reaches
    pdf = pd.concat([pdf, lone], ignore_index=True)
    fit = fit_fixed_effects(spark.createDataFrame(pdf), ["sector"], "t", [], ["y"], exposure="z",
                            ref_period=3, correction="cr1")
    names, beta, se, ssr, n, k = dense_fit(pdf, ["sector"], "t", [], "y", exposure="z", ref=3)
    i9 = fit.names.index("exposure:9")
    assert np.isnan(fit.coef[i9, 0]) and np.isnan(fit.se[i9, 0])
    for i, name in enumerate(fit.names):
        if name.startswith("exposure:") and name != "exposure:9":
            assert abs(fit.coef[i, 0] - beta[names.index(name)]) < 1e-9
    assert abs(fit.ssr[0] - ssr) < 1e-8
