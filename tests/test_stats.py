"""Statistics operators against NumPy on small frames built here (with odd rows)."""

import math

import numpy as np
import pandas as pd

from panelspark.operators.pca import first_component
from panelspark.operators.stats import (
    correlation_matrix, histogram, median_split, row_mean, scale_to_max, standardize,
    weighted_covariance, weighted_line, weighted_rollup,
)

COLS = ["a", "b", "c"]


def _frame(spark):
    rng = np.random.default_rng(0)
    rows = []
    for i in range(12):
        a = rng.normal()
        rows.append((f"k{i}", a, 0.5 * a + rng.normal(), -a + 0.3 * rng.normal(), float(rng.integers(1, 9))))
    rows.append(("k_missing", None, 1.0, 2.0, 3.0))       # a missing score
    rows.append(("k_noweight", 0.1, 0.2, 0.3, None))      # a missing weight
    return spark.createDataFrame(rows, "k string, a double, b double, c double, w double")


def test_standardize_sample_sd_and_constant(spark):
    df = spark.createDataFrame([("x", 1.0, 5.0), ("y", 2.0, 5.0), ("z", 4.0, 5.0), ("n", None, 5.0)],
                               "k string, v double, const double")
    out = {r.k: r for r in standardize(df, ["v", "const"]).collect()}
    v = np.array([1.0, 2.0, 4.0])
    z = (v - v.mean()) / v.std(ddof=1)
    assert abs(out["x"].z_v - z[0]) < 1e-12 and out["n"].z_v is None
    assert all(out[k].z_const is None for k in out)


def test_median_split_ties_high_null_low(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("c", 2.0), ("d", 3.0), ("e", None)],
                               "k string, v double")
    out = {r.k: r.half for r in median_split(df, "v").collect()}
    assert out == {"a": "low", "b": "high", "c": "high", "d": "high", "e": "low"}
    even = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("c", 3.0), ("d", 4.0)], "k string, v double")
    assert {r.k: r.half for r in median_split(even, "v").collect()} == \
        {"a": "low", "b": "low", "c": "high", "d": "high"}


def test_correlation_matrix_pairwise(spark):
    df = _frame(spark)
    pdf = df.toPandas()
    out = {(r.measure_a, r.measure_b): r for r in correlation_matrix(df, COLS).collect()}
    assert len(out) == 9
    for a in COLS:
        for b in COLS:
            m = pdf[list(dict.fromkeys([a, b]))].dropna()
            r = np.corrcoef(m[a], m[b])[0, 1]
            assert out[(a, b)].n == len(m) and abs(out[(a, b)].r - r) < 1e-12


def test_weighted_covariance_scale_free(spark):
    df = _frame(spark)
    pdf = df.toPandas()
    out = {(r.measure_a, r.measure_b): r for r in weighted_covariance(df, COLS, "w").collect()}
    m = pdf[["a", "c", "w"]].dropna()
    w = m.w.to_numpy()
    ma, mc = np.average(m.a, weights=w), np.average(m.c, weights=w)
    cov = np.sum(w * (m.a - ma) * (m.c - mc)) / w.sum()
    va = np.sum(w * (m.a - ma) ** 2) / w.sum()
    vc = np.sum(w * (m.c - mc) ** 2) / w.sum()
    assert abs(out[("a", "c")].cov - cov) < 1e-12
    assert abs(out[("c", "a")].r - cov / math.sqrt(va * vc)) < 1e-12
    scaled = {(r.measure_a, r.measure_b): r.r for r in
              weighted_covariance(df.withColumn("w", df.w * 7), COLS, "w").collect()}
    assert abs(scaled[("a", "c")] - out[("a", "c")].r) < 1e-12


def test_histogram_edges_and_empty_bins(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (1.0,), (10.0,), (None,)], "v double")
    out = sorted(histogram(df, ["v"], bins=10).collect(), key=lambda r: r.bin)
    assert [r["count"] for r in out] == [1, 2, 0, 0, 0, 0, 0, 0, 0, 1]
    assert out[0].lower == 0.0 and out[-1].upper == 10.0
    const = spark.createDataFrame([(2.0,), (2.0,)], "v double")
    assert [r["count"] for r in sorted(histogram(const, ["v"]).collect(), key=lambda r: r.bin)][0] == 2


def test_weighted_line_squared_weights_matches_polyfit(spark):
    rng = np.random.default_rng(2)
    x, w = rng.normal(size=20), rng.uniform(0.1, 2, size=20)
    y = 3 - 2 * x + rng.normal(size=20)
    df = spark.createDataFrame(pd.DataFrame({"x": x, "y": y, "w": w}))
    got = weighted_line(df, "x", "y", "w", power=2.0).collect()[0]
    slope, intercept = np.polyfit(x, y, 1, w=w)
    assert abs(got.slope - slope) < 1e-10 and abs(got.intercept - intercept) < 1e-10


def test_weighted_rollup_masks_per_measure(spark):
    df = spark.createDataFrame([("g", 1.0, None, 2.0), ("g", 3.0, 4.0, 6.0), ("g", None, 5.0, None),
                                ("h", None, None, None)], "g string, a double, b double, w double")
    out = {r.g: r for r in weighted_rollup(df, ["g"], ["a", "b"], "w").collect()}
    assert abs(out["g"].a - (1 * 2 + 3 * 6) / 8) < 1e-12 and abs(out["g"].b - 4.0) < 1e-12
    assert out["g"].w == 8.0 and out["h"].w == 0.0 and out["h"].a is None


def test_row_mean_and_scale(spark):
    df = spark.createDataFrame([("x", 1.0, None, 3.0, 4.0), ("y", None, None, None, 0.0)],
                               "k string, a double, b double, c double, w double")
    m, n = row_mean(["a", "b", "c"])
    out = {r.k: r for r in df.select("k", m.alias("m"), n.alias("n")).collect()}
    assert out["x"].m == 2.0 and out["x"].n == 2 and out["y"].m is None and out["y"].n == 0
    s = {r.k: r.scaled for r in scale_to_max(df, "w", 10).collect()}
    assert s == {"x": 10.0, "y": 0.0}


def test_first_component_matches_eigen_and_is_scale_free(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=15)
    pdf = pd.DataFrame({"k": [f"k{i}" for i in range(15)], "a": base + 0.3 * rng.normal(size=15),
                        "b": base + 0.5 * rng.normal(size=15), "c": -base + rng.normal(size=15)})
    pdf = pd.concat([pdf, pd.DataFrame({"k": ["incomplete"], "a": [1.0], "b": [np.nan], "c": [0.0]})],
                    ignore_index=True)
    df = spark.createDataFrame(pdf)
    got, share = first_component(df, ["k"], COLS, "a")
    got = got.toPandas().set_index("k").pc1
    full = pdf.dropna()
    z = (full[COLS] - full[COLS].mean()) / full[COLS].std(ddof=1)
    vals, vecs = np.linalg.eigh(np.corrcoef(z.T.to_numpy()))
    v = vecs[:, -1] * np.sign(vecs[0, -1])
    pc = z.to_numpy() @ v
    pc = (pc - pc.mean()) / pc.std(ddof=0)
    np.testing.assert_allclose(got.loc[full.k].to_numpy(), pc, atol=1e-10)
    assert abs(share - vals[-1] / vals.sum()) < 1e-12 and "incomplete" not in got.index
    scaled = df.withColumn("b", df.b * 1000)
    got2, share2 = first_component(scaled, ["k"], COLS, "a")
    np.testing.assert_allclose(got2.toPandas().set_index("k").pc1.loc[full.k].to_numpy(), pc, atol=1e-10)


def test_exact_median_matches_numpy(spark):
    from panelspark.operators.stats import exact_median
    rng = np.random.default_rng(9)
    for n, buckets in [(1, 1024), (2, 1024), (101, 1024), (1000, 50), (2000, 2)]:
        v = np.round(rng.normal(size=n), 1)        # rounding makes ties
        df = spark.createDataFrame([(float(x),) for x in v] + [(None,)], "v double")
        assert abs(exact_median(df, "v", buckets=buckets) - float(np.median(v))) < 1e-12
    assert exact_median(spark.createDataFrame([(None,)], "v double"), "v") is None


def test_exact_median_of_many_distinct_and_extreme_values(spark):
    from panelspark.operators.stats import exact_median
    v = np.concatenate([np.random.default_rng(3).normal(size=5000), [1e300, -1e300, 1e-300]])
    df = spark.createDataFrame([(float(x),) for x in v], "v double")
    assert exact_median(df, "v") == float(np.median(v))
