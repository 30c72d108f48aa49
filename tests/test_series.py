"""Series parsing, Student t helpers and line fits."""

import math

import numpy as np
import pandas as pd

from panelspark.functions.tdist import t_quantile, t_two_sided_p
from panelspark.operators.ols import fit_line, line_inference
from panelspark.plans import series
from panelspark.sources.store import read_delimited, write_table
from panelspark.sources.tables import SCHEMAS


def test_t_distribution_known_values():
    assert abs(t_two_sided_p(2.0, 10) - 0.07338803477074) < 1e-10
    assert abs(t_quantile(0.975, 10) - 2.228138851986) < 1e-9
    assert abs(t_quantile(0.975, 228) - 1.970423) < 1e-5
    assert abs(t_two_sided_p(0.0, 5) - 1.0) < 1e-12


def test_line_fit_and_inference_match_numpy(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=30)
    y = 1.5 + 0.7 * x + rng.normal(size=30)
    pdf = pd.DataFrame({"g": "p", "x": x, "y": y})
    pdf.loc[30] = ["p", None, 2.0]   # an incomplete row is ignored
    fit = fit_line(spark.createDataFrame(pdf), ["g"], "x", "y")
    inf = {r.term: r for r in line_inference(fit, ["g"]).collect()}
    X = np.column_stack([np.ones(30), x])
    beta, res, *_ = np.linalg.lstsq(X, y, rcond=None)
    e = y - X @ beta
    s2 = e @ e / 28
    se = np.sqrt(np.diag(s2 * np.linalg.inv(X.T @ X)))
    assert abs(inf["slope"].coef - beta[1]) < 1e-10 and abs(inf["intercept"].se - se[0]) < 1e-10
    ll = -30 / 2 * (math.log(2 * math.pi * (e @ e) / 30) + 1)
    assert abs(inf["slope"].loglik - ll) < 1e-8 and abs(inf["slope"].bic - (-2 * ll + 2 * math.log(30))) < 1e-8
    t = beta[1] / se[1]
    assert abs(inf["slope"].p - t_two_sided_p(t, 28)) < 1e-12
    assert abs(inf["slope"].f - t * t) < 1e-6


def test_quotes_round_trip_through_text(spark, tmp_path):
    # made-up quote lines for the test, including a dividend line and a repeated line
    rows = [("IX1", "Dec 1, 2025", "6,827.41", "6,900.00", "6,700.10", "6,850.00", "6,850.00", "1,234"),
            ("IX1", "Dec 1, 2025", "6,827.41", "6,900.00", "6,700.10", "6,850.00", "6,850.00", "1,234"),
            ("IX1", "Nov 3, 2025", "749.98", "760", "740", "755.5", "755.5", "-"),
            ("IX1", "Nov 20, 2025", "0.412 Dividend", None, None, None, None, None)]
    df = spark.createDataFrame(rows, SCHEMAS["quotes"])
    path = str(tmp_path / "quotes_txt")
    write_table(df, path, fmt="csv")
    back = read_delimited(spark, path, SCHEMAS["quotes"])
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
    back.write.parquet(str(tmp_path / "quotes.parquet"))
    out = {r.month.month: r for r in series.quote_ingest(spark, str(tmp_path)).collect()}
    assert out[12].close == 6850.0 and out[12].volume == 1234
    assert out[11].close == 755.5 and out[11].volume is None
    div = series.quote_dividends(spark, str(tmp_path)).collect()
    assert len(div) == 1 and div[0].amount == 0.412


def test_alignment_keeps_gaps_and_unknown_names(spark, sf01):
    out = series.series_alignment(spark, sf01, names=["JO000M00000", "IX0000000", "NOT_A_SERIES"]).toPandas()
    months = out.month.unique()
    assert len(out) == 3 * len(months)
    assert out[out.name == "NOT_A_SERIES"].value.isna().all()
    again = series.series_alignment(spark, sf01, names=["NOT_A_SERIES", "IX0000000", "JO000M00000"]).toPandas()
    pd.testing.assert_frame_equal(out.sort_values(["month", "name"]).reset_index(drop=True),
                                  again.sort_values(["month", "name"]).reset_index(drop=True))


def test_stored_model_round_trip(spark, sf01, tmp_path):
    pairs = [("IX0000000", "JO000M00000"), ("IX0000001", "JO000D00000")]
    path = str(tmp_path / "model")
    fit = series.pre_cutoff_ols(spark, sf01, pairs=pairs, model_path=path).toPandas()
    cal = series.series_calibration(spark, sf01, pairs=pairs, model_path=path).toPandas()
    row = fit[fit.y_name == "JO000M00000"].iloc[0]
    c = cal[cal.y_name == "JO000M00000"]
    np.testing.assert_allclose(c.y_in_x_units, (c.y_value - row.intercept) / row.slope)
    assert len(fit) == 2


def test_residual_diagnostics_match_numpy(spark):
    from panelspark.operators.ols import residual_diagnostics
    rng = np.random.default_rng(12)
    n = 60
    x = np.cumsum(rng.normal(size=n)) + 50
    y = 2.0 + 0.5 * x + rng.standard_t(5, size=n)
    pdf = pd.DataFrame({"g": "p", "t": np.arange(n), "x": x, "y": y}).sample(frac=1, random_state=1)
    df = spark.createDataFrame(pdf)
    fit = fit_line(df, ["g"], "x", "y")
    d = residual_diagnostics(df, fit, ["g"], "t", "x", "y").collect()[0]
    b, a = np.polyfit(x, y, 1)
    e = y - a - b * x
    m2, m3, m4 = (e ** 2).mean(), (e ** 3).mean(), (e ** 4).mean()
    skew, kurt = m3 / m2 ** 1.5, m4 / m2 ** 2
    assert abs(d.durbin_watson - np.sum(np.diff(e) ** 2) / np.sum(e ** 2)) < 1e-9
    assert abs(d.skew - skew) < 1e-9 and abs(d.kurtosis - kurt) < 1e-9
    jb = n / 6 * (skew ** 2 + (kurt - 3) ** 2 / 4)
    assert abs(d.jarque_bera - jb) < 1e-8 and abs(d.jb_p - math.exp(-jb / 2)) < 1e-12
    X = np.column_stack([np.ones(n), x])
    ev = np.linalg.eigvalsh(X.T @ X)
    assert abs(d.condition_number - math.sqrt(ev[-1] / ev[0])) / d.condition_number < 1e-6
    # omnibus: D'Agostino skewness and Anscombe-Glynn kurtosis approximations
    yv = skew * math.sqrt((n + 1) * (n + 3) / (6.0 * (n - 2)))
    beta2 = 3.0 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    w2 = -1 + math.sqrt(2 * (beta2 - 1))
    zs = 1 / math.sqrt(0.5 * math.log(w2)) * math.asinh(yv / math.sqrt(2 / (w2 - 1)))
    e3 = 3.0 * (n - 1) / (n + 1)
    varb2 = 24.0 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    xk = (kurt - e3) / math.sqrt(varb2)
    sb1 = 6.0 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * math.sqrt(6.0 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    aa = 6.0 + 8.0 / sb1 * (2.0 / sb1 + math.sqrt(1 + 4.0 / sb1 ** 2))
    den = 1 + xk * math.sqrt(2 / (aa - 4.0))
    zk = ((1 - 2 / (9 * aa)) - np.sign(den) * ((1 - 2 / aa) / abs(den)) ** (1 / 3)) / math.sqrt(2 / (9 * aa))
    assert abs(d.omnibus - (zs ** 2 + zk ** 2)) < 1e-8
