"""Fits of many models at once against separate fits."""

import datetime as dt
import itertools

import numpy as np
import pytest

from panelspark.operators.absorb import exposure_equations, fit_each, fit_fixed_effects
from panelspark.plans import models, robustness
from panelspark.plans.dates import EVENT_DATE, REFERENCE_MONTH
from panelspark.plans.postings import SERIES, postings
from panelspark.sources.tables import as_of
from tests.dense import dense_fit
from tests.test_inference import made_up_cells


def test_each_group_has_its_own_fit(spark):
    cells = made_up_cells(regions=4)
    cells["half"] = np.where(cells.region < "r2", "a", "b")
    cells["x"] = np.sin(np.arange(len(cells)))
    cells = cells[(cells.half == "a") | (cells.month != cells.month.max())]  # a period that only one group has
    fits = fit_each(spark.createDataFrame(cells), SERIES, "half", "month", ["x"], ["y"], exposure="pc1", ref_period=REFERENCE_MONTH, correction="cr1")
    for half, fit in fits.items():
        own = fit_fixed_effects(spark.createDataFrame(cells[cells.half == half]), SERIES, "month", ["x"], ["y"], exposure="pc1",
                                ref_period=REFERENCE_MONTH, correction="cr1")
        at = [fit.names.index(name) for name in own.names]
        np.testing.assert_allclose(fit.coef[at], own.coef, atol=1e-9)
        np.testing.assert_allclose(fit.se[at], own.se, atol=1e-9)
        assert fit.n == own.n and fit.k_params == own.k_params


def test_any_exposure_from_the_same_equations(spark):
    cells = made_up_cells(regions=3)
    sectors, fit = exposure_equations(spark.createDataFrame(cells), SERIES, "sector_name", "month", "y", REFERENCE_MONTH)
    for exposures in itertools.islice(itertools.permutations([-1.5, -0.5, 0.5, 4.0]), 0, 24, 7):
        cells["pc1"] = cells.sector_name.map(dict(zip(sectors, exposures)))
        want = fit_fixed_effects(spark.createDataFrame(cells), SERIES, "month", [], ["y"], exposure="pc1", ref_period=REFERENCE_MONTH, with_se=False)
        got = fit(np.array(exposures))
        assert got.names == want.names and got.n == want.n
        np.testing.assert_allclose(got.coef, want.coef, atol=1e-8)


def test_randomized_exposures(spark, sf001, monkeypatch):
    cells = made_up_cells(regions=3)
    monkeypatch.setattr(robustness, "event_cells", lambda *_: spark.createDataFrame(cells))
    all_orders = robustness.exposure_randomization_test(spark, "").first()
    some = robustness.exposure_randomization_test(spark, "", n_permutations=23).first()
    effects = []
    for order in itertools.permutations([-1.5, -0.5, 0.5, 1.5]):
        moved = cells.assign(pc1=cells.sector_name.map({f"sector {i}": z for i, z in enumerate(order)}))
        names, beta, *_ = dense_fit(moved, SERIES, "month", [], "y", exposure="pc1", ref=REFERENCE_MONTH)
        side = lambda after: np.mean([b for m, b in zip(names, beta) if m.startswith("exposure:") and (m[9:16] > "2022-11") == after])
        effects.append(side(True) - side(False))
    assert all_orders.n_sectors == 4 and all_orders.effect == some.effect == pytest.approx(effects[0], abs=1e-8)
    assert all_orders.p == pytest.approx(np.mean(np.abs(effects) >= abs(effects[0]) * (1 - 1e-9))) and all_orders.spread == pytest.approx(np.std(effects))
    assert some.spread == pytest.approx(all_orders.spread, rel=0.5)


def test_level_shift_at_other_dates(spark, sf001):
    got = {r.event_date: r for r in robustness.event_date_placebo(spark, sf001).collect()}
    twfe = models.posting_twfe(spark, sf001).first()
    assert (got[EVENT_DATE].n, got[EVENT_DATE].coef, got[EVENT_DATE].se) == pytest.approx((twfe.n, twfe.coef, twfe.se), rel=1e-8)
    rows = postings(spark, sf001, "raw").where("value is not null").toPandas()
    rows["week"] = [d.isocalendar()[1] for d in rows.obs_date]
    for event, start, end in [(dt.date(2024, 2, 29), dt.date(2023, 2, 28), dt.date(2025, 2, 28)), (dt.date(2023, 2, 28), dt.date(2022, 2, 28), dt.date(2024, 2, 28)),
                              (dt.date(2025, 2, 28), dt.date(2024, 2, 28), dt.date(2026, 2, 28))]:
        own = rows[(rows.obs_date >= start) & (rows.obs_date < end)]
        own = own.assign(post=(own.obs_date > event).astype(float))
        _, beta, se, _, n, _ = dense_fit(own, SERIES, "week", ["post"], "value", correction="panel")
        assert (got[event].n, got[event].coef, got[event].se, got[event].t) == pytest.approx((n, beta[0], se[0], beta[0] / se[0]), rel=1e-7)
    assert min(got) == dt.date(2022, 1, 31) and sorted(r.rank for r in got.values()) == list(range(1, len(got) + 1))


def test_vintages_of_the_event_study(spark, sf001):
    got = {r.vintage: r for r in robustness.event_study_by_vintage(spark, sf001).collect()}
    final = got[max(got)]
    assert final.revision == pytest.approx(0, abs=1e-9)
    assert final.post_mean == pytest.approx(models.event_path_summary(spark, sf001).first().post_mean, abs=1e-8)
    assert min(got) == dt.date(2023, 1, 1)
    for vintage in (dt.date(2023, 1, 1), dt.date(2023, 9, 1)):
        moment = dt.datetime.combine(vintage, dt.time())
        known = models.event_cells(spark, as_of(sf001, moment)).select(*SERIES, "month", "pc1", "y")
        both = known.join(models.event_cells(spark, sf001).selectExpr(*SERIES, "month", "y as today"), [*SERIES, "month"]).toPandas()
        assert (got[vintage].n, got[vintage].last_month) == (len(both), both.month.max().strftime("%Y-%m"))
        for y, mean in (("y", got[vintage].post_mean), ("today", got[vintage].post_mean_today)):
            names, beta, *_ = dense_fit(both, SERIES, "month", [], y, exposure="pc1", ref=REFERENCE_MONTH)
            assert mean == pytest.approx(np.mean([b for m, b in zip(names, beta) if m.startswith("exposure:") and m[9:16] > "2022-11"]), abs=1e-7)
