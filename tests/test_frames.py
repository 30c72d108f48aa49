"""Small reshaping and filtering operators on frames built here."""

import datetime as dt

from panelspark.operators.frames import complete_cases, conform, period_range, widen
from panelspark.operators.panel import join_panels, period_domain, resample_monthly
from panelspark.operators.stats import confidence_band, weighted_mean

D = dt.date


def test_conform_complete_and_range(spark):
    df = spark.createDataFrame([("a", D(2020, 1, 1), 1.0, "x"), ("b", D(2020, 3, 1), float("nan"), "y"),
                                ("c", D(2020, 5, 1), None, "z")], "Code string, Day date, Val double, junk string")
    c = conform(df, {"Code": "code", "Day": "day", "Val": "value"})
    assert c.columns == ["code", "day", "value"]
    assert [r.code for r in complete_cases(c, ["value"]).collect()] == ["a"]
    assert sorted(r.code for r in period_range(c, "day", start=D(2020, 2, 1)).collect()) == ["b", "c"]
    assert [r.code for r in period_range(c, "day", before=D(2020, 3, 1)).collect()] == ["a"]


def test_resample_spine_and_domain(spark):
    df = spark.createDataFrame([("s", D(2020, 1, 5), 1.0), ("s", D(2020, 1, 6), 3.0), ("s", D(2020, 2, 1), None),
                                ("s", D(2020, 4, 9), 4.0)], "k string, d date, v double")
    out = {r.month: r for r in resample_monthly(df, ["k"], "d", "v").collect()}
    assert sorted(out) == [D(2020, 1, 1), D(2020, 2, 1), D(2020, 3, 1), D(2020, 4, 1)]
    assert out[D(2020, 1, 1)].value == 2.0 and out[D(2020, 1, 1)].n_days == 2
    assert out[D(2020, 2, 1)].value is None and out[D(2020, 3, 1)].n_days == 0
    panel = resample_monthly(df, ["k"], "d", "v")
    assert period_domain(panel, "month", exclude=D(2020, 2, 1)) == [D(2020, 1, 1), D(2020, 3, 1), D(2020, 4, 1)]
    other = spark.createDataFrame([("s", D(2020, 1, 1), 9.0)], "k string, month date, w double")
    assert join_panels(panel, other, ["k", "month"]).count() == 1


def test_widen_weighted_mean_and_band(spark):
    df = spark.createDataFrame([("2021-01", "a", 1.0, 0.1), ("2021-01", "b", 2.0, 0.2), ("2021-02", "a", 3.0, None)],
                               "month string, outcome string, beta double, se double")
    w = {r.month: r for r in widen(df, ["month"], "outcome", ["a", "b"], ["beta", "se"]).collect()}
    assert w["2021-01"].beta_b == 2.0 and w["2021-02"].beta_b is None and w["2021-01"].se_a == 0.1
    band = {r.month + r.outcome: r for r in confidence_band(df).collect()}
    assert abs(band["2021-01a"].upper - (1.0 + 1.96 * 0.1)) < 1e-12 and band["2021-02a"].lower is None
    wm = spark.createDataFrame([(1.0, 1.0), (3.0, 3.0), (None, 5.0), (7.0, None)], "x double, w double")
    assert weighted_mean(wm, "x", "w").collect()[0][0] == 2.5
