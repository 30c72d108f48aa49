"""Correlations between many series, and ranges of new values, against NumPy."""

import numpy as np
import pandas as pd
import pytest

from panelspark.functions.columns import parse_decimal
from panelspark.functions.tdist import t_quantile
from panelspark.operators import partners
from panelspark.plans import series
from panelspark.plans.dates import OLS_CUTOFF


def best_by_pairs(ys: pd.DataFrame, xs: pd.DataFrame, least: int) -> dict:
    """The best partner by a separate fit of every pair; columns are series."""
    found = {}
    for y in ys:
        fits = []
        for x in xs:
            both = pd.concat([ys[y], xs[x]], axis=1, keys="yx").dropna()
            if len(both) >= least and both.x.nunique() > 1 and both.y.nunique() > 1:
                a, b = both.x - both.x.mean(), both.y - both.y.mean()
                fits.append(((a @ b) ** 2 / (a @ a) / (b @ b), x, len(both), (a @ b) / (a @ a)))
        if fits:
            top = max(f[0] for f in fits)
            r2, x, n, slope = min((f for f in fits if f[0] >= top - 1e-9), key=lambda f: f[1])
            found[y] = (x, n, r2, slope)
    return found


def long(spark, wide):
    rows = [(name, i, float(v)) for name in wide for i, v in wide[name].dropna().items()]
    return spark.createDataFrame(rows, "name string, t int, v double")


@pytest.mark.parametrize("group", [1024, 7])
def test_best_partner_among_all(spark, monkeypatch, group):
    monkeypatch.setattr(partners, "GROUP_SERIES", group)
    rng = np.random.default_rng(4)
    walks = lambda names, top: pd.DataFrame({n: rng.normal(size=40).cumsum() + top for n in names})
    ys, xs = walks([f"y{i:02d}" for i in range(25)], 3), walks([f"x{i:02d}" for i in range(20)], 5000)
    ys = ys.where(rng.random(ys.shape) > 0.2)
    xs = xs.where(rng.random(xs.shape) > 0.2)
    xs["a copy"], xs["x copy"] = xs.x03 * 2.5, xs.x03 * 0.001  # equal correlations: the first in text order wins
    xs["flat"], ys["flat"] = 0.1, 7.7
    ys["late"] = ys.y00.where(ys.index > 35)                   # too few periods
    ys["step"] = [0.3] * 30 + [9e6] * 10                       # constant where the next one has values
    xs["early"] = xs.x01.where(xs.index < 30)
    ys["like x03"] = xs.x03 * -3 + 1
    got = {r["name"]: tuple(r)[1:] for r in partners.best_partner(long(spark, ys), long(spark, xs), "name", "t", "v", 12).collect()}
    want = best_by_pairs(ys, xs, 12)
    assert got.keys() == want.keys() and got["like x03"][0] == "a copy"
    for name, (partner, n, r2, slope) in want.items():
        assert got[name][:2] == (partner, n) and got[name][2:] == pytest.approx((r2, slope), rel=1e-8)


def test_best_symbol_of_every_series(spark, sf001):
    values = series.monthly_values(spark, sf001).toPandas()
    values = values[values.month < OLS_CUTOFF]
    wide = values.pivot(index="month", columns="name", values="value")
    symbols = set(values[values.is_symbol].name)
    want = best_by_pairs(wide[[c for c in wide if c not in symbols]], wide[[c for c in wide if c in symbols]], 12)
    rows = series.best_tracking_symbol(spark, sf001).collect()
    assert len(rows) == len({r.series_id for r in rows}) > 0
    for r in rows:
        if r.series_id in want:
            assert (r.symbol, r.n) == want[r.series_id][:2] and (r.r2, r.slope) == pytest.approx(want[r.series_id][2:], rel=1e-7)
        else:
            assert tuple(r)[1:] == (None,) * 4


def test_ranges_of_new_values(spark, sf001):
    pairs = series.paired_values(spark, sf001).toPandas()
    got = series.series_divergence(spark, sf001).toPandas().set_index(["x_name", "y_name", "month"])
    assert got.index.is_unique
    n_rows = 0
    for (x, y), rows in pairs.groupby(["x_name", "y_name"]):
        old, new = rows[rows.month < OLS_CUTOFF], rows[rows.month >= OLS_CUTOFF]
        if len(old) < 3 or old.x_value.nunique() < 2:
            continue
        slope, intercept = np.polyfit(old.x_value, old.y_value, 1)
        s2 = ((old.y_value - intercept - slope * old.x_value) ** 2).sum() / (len(old) - 2)
        off = old.x_value - old.x_value.mean()
        n_rows += len(new)
        for r in new.itertuples():
            reach = t_quantile(0.975, len(old) - 2) * np.sqrt(s2 * (1 + 1 / len(old) + (r.x_value - old.x_value.mean()) ** 2 / (off @ off)))
            expected = intercept + slope * r.x_value
            row = got.loc[(x, y, r.month)]
            assert (row.expected, row.lower, row.upper) == pytest.approx((expected, expected - reach, expected + reach), rel=1e-6)
            assert row.outside == (not row.lower <= r.y_value <= row.upper) and row.gap == pytest.approx(r.y_value - row.expected)
    assert n_rows == len(got) > 0


def test_default_pairs_are_two_stars(spark, sf001):
    pairs = [tuple(r) for r in series.default_pairs(spark, sf001).collect()]
    listed = series.paired_values(spark, sf001, pairs)
    default = series.paired_values(spark, sf001)
    assert len(pairs) == len(set(pairs)) and default.count() == listed.count() == default.intersect(listed).count()


def test_only_decimal_numbers_are_values(spark):
    texts = {"12": 12.0, " -1.5 ": -1.5, ".5": 0.5, "3.": 3.0, "1e3": 1000.0, "+2": 2.0, "0": 0.0,
             "12d": None, "1.5f": None, "NaN": None, "Infinity": None, "-inf": None, ".": None, "": None, "1,000": None, "0x10": None, None: None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_decimal("t").alias("v")).collect()
    assert {r.t: r.v for r in rows} == texts
