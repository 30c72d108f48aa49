"""Simple (one-regressor) least squares per group, with classical inference.

The fit is one aggregation per group with Spark's numerically stable
co-moment aggregates (``regr_*``); no row leaves the executors.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from panelspark.functions.tdist import t_p_values, t_quantiles


def fit_line(df: DataFrame, by: list[str], x: str, y: str) -> DataFrame:
    """OLS of y on x with an intercept per group, on rows where both are non-null.

    Returns n, intercept, slope, r2 and the co-moments (sxx, syy, sxy, mean_x,
    mean_y) used for inference. Fewer than 2 rows or constant x give NULL fits.
    """
    ok = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
    agg = ok.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.regr_sxx(y, x).alias("sxx"), F.regr_syy(y, x).alias("syy"),
        F.regr_sxy(y, x).alias("sxy"), F.avg(x).alias("mean_x"), F.avg(y).alias("mean_y"))
    good = (F.col("n") >= 2) & (F.col("sxx") > 0)
    slope = F.when(good, F.col("sxy") / F.col("sxx"))
    r2 = F.when(good & (F.col("syy") > 0), F.col("sxy") * F.col("sxy") / (F.col("sxx") * F.col("syy")))
    return agg.select(*by, F.col("n").cast("long").alias("n"),
                      (F.col("mean_y") - slope * F.col("mean_x")).alias("intercept"),
                      slope.alias("slope"), r2.alias("r2"),
                      "sxx", "syy", "sxy", "mean_x", "mean_y")


@pandas_udf(T.DoubleType())
def _t_p(t: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series(t_p_values(t.to_numpy(dtype=float, na_value=float("nan")),
                                dof.to_numpy(dtype=float, na_value=float("nan"))))


@pandas_udf(T.DoubleType())
def _t_q975(dof: pd.Series) -> pd.Series:
    return pd.Series(t_quantiles(0.975, dof.to_numpy(dtype=float, na_value=float("nan"))))


def line_inference(fit: DataFrame, by: list[str]) -> DataFrame:
    """Classical inference for each fitted line, one row per group and term.

    Standard errors use the residual variance SSR/(n-2); p is two-sided Student t
    with n-2 degrees of freedom; the interval uses the 0.975 t quantile. Groups with
    n < 3 are omitted. Also r2, adjusted r2, F, Gaussian log-likelihood, AIC, BIC.
    """
    n = F.col("n").cast("double")
    ssr = F.greatest(F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx"), F.lit(0.0))
    s2 = ssr / (n - 2)
    se_slope = F.sqrt(s2 / F.col("sxx"))
    se_int = F.sqrt(s2 * (1 / n + F.col("mean_x") * F.col("mean_x") / F.col("sxx")))
    base = (fit.filter((F.col("n") >= 3) & F.col("slope").isNotNull())
            .withColumn("_ssr", ssr)
            .withColumn("loglik", -n / 2 * (F.log(F.lit(2 * math.pi) * F.col("_ssr") / n) + 1))
            .withColumn("_se_s", se_slope).withColumn("_se_i", se_int))
    terms = base.select(*by, "n", "r2", "loglik", "slope", "_se_s", F.inline(F.array(
        F.struct(F.lit("intercept").alias("term"), F.col("intercept").alias("coef"),
                 F.col("_se_i").alias("se")),
        F.struct(F.lit("slope").alias("term"), F.col("slope").alias("coef"),
                 F.col("_se_s").alias("se")))))
    dof = (F.col("n") - 2).cast("double")
    nd = F.col("n").cast("double")
    t_slope = F.try_divide(F.col("slope"), F.col("_se_s"))
    out = (terms.withColumn("t", F.try_divide(F.col("coef"), F.col("se")))
           .withColumn("_q", _t_q975(dof))
           .withColumn("p", _t_p(F.col("t"), dof)))
    return out.select(
        *by, "term", "coef", "se", "t", "p",
        (F.col("coef") - F.col("_q") * F.col("se")).alias("ci_low"),
        (F.col("coef") + F.col("_q") * F.col("se")).alias("ci_high"),
        "r2", (1 - (1 - F.col("r2")) * (nd - 1) / (nd - 2)).alias("adj_r2"),
        (t_slope * t_slope).alias("f"), "loglik",
        (-2 * F.col("loglik") + 4).alias("aic"),
        (-2 * F.col("loglik") + 2 * F.log(nd)).alias("bic"))


def prediction_ranges(rows: DataFrame, fit: DataFrame, by: list[str], x: str, y: str) -> DataFrame:
    """Rows with what their group's line expects (``expected``) and the range that holds 95% of new values.

    ``fit`` has the columns of :func:`fit_line`. Groups with fewer than three rows in the fit,
    or constant x, give no rows.
    """
    left = (F.col("n") - 2).cast("double")
    ssr = F.greatest(F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx"), F.lit(0.0))
    lines = (fit.filter((F.col("n") >= 3) & F.col("slope").isNotNull())
             .select(*by, "n", "intercept", "slope", "mean_x", "sxx", (_t_q975(left) * F.sqrt(ssr / left)).alias("_reach")))
    off = F.col(x) - F.col("mean_x")
    reach = F.col("_reach") * F.sqrt(1 + 1 / F.col("n") + off * off / F.col("sxx"))
    expected = F.col("intercept") + F.col("slope") * F.col(x)
    return (rows.filter(F.col(x).isNotNull() & F.col(y).isNotNull()).join(lines, by)
            .withColumns({"expected": expected, "lower": expected - reach, "upper": expected + reach}))


def _skew_z(s, n):
    """D'Agostino's normal approximation for the sample skewness (column expression)."""
    y = s * F.sqrt((n + 1) * (n + 3) / (6.0 * (n - 2)))
    beta2 = 3.0 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    w2 = -1 + F.sqrt(2 * (beta2 - 1))
    delta = 1 / F.sqrt(0.5 * F.log(w2))
    alpha = F.sqrt(2 / (w2 - 1))
    y = F.when(y == 0, F.lit(1.0)).otherwise(y)
    return delta * F.log(y / alpha + F.sqrt((y / alpha) * (y / alpha) + 1))


def _kurt_z(b2, n):
    """Anscombe and Glynn's normal approximation for the sample kurtosis (column expression)."""
    e = 3.0 * (n - 1) / (n + 1)
    varb2 = 24.0 * n * (n - 2) * (n - 3) / ((n + 1) * (n + 1) * (n + 3) * (n + 5))
    x = (b2 - e) / F.sqrt(varb2)
    sb1 = 6.0 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * F.sqrt(6.0 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    a = 6.0 + 8.0 / sb1 * (2.0 / sb1 + F.sqrt(1 + 4.0 / (sb1 * sb1)))
    term1 = 1 - 2 / (9.0 * a)
    denom = 1 + x * F.sqrt(2 / (a - 4.0))
    term2 = F.signum(denom) * F.pow((1 - 2 / a) / F.abs(denom), F.lit(1.0 / 3))
    return (term1 - term2) / F.sqrt(2 / (9.0 * a))


def residual_diagnostics(rows: DataFrame, fit: DataFrame, by: list[str], time: str,
                         x: str, y: str) -> DataFrame:
    """Residual checks for each fitted line, one row per group.

    Durbin-Watson (residuals in time order: a window partitioned by group, whose
    size is the group's own series length), skewness and kurtosis of residuals
    (moment estimators; kurtosis not in excess), Jarque-Bera and the omnibus
    normality statistic with their chi-squared(2) tail probabilities, and the
    condition number of [1, x]'[1, x].
    """
    from pyspark.sql.window import Window

    params = fit.select(*by, "intercept", "slope")
    r = (rows.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
         .join(params, by)
         .filter(F.col("slope").isNotNull())
         .withColumn("_e", F.col(y) - F.col("intercept") - F.col("slope") * F.col(x)))
    w = Window.partitionBy(*by).orderBy(time)
    r = r.withColumn("_de", F.col("_e") - F.lag("_e").over(w))
    agg = r.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("_de") * F.col("_de")).alias("_sdd"),
        F.sum(F.col("_e") * F.col("_e")).alias("_see"), F.skewness("_e").alias("skew"),
        (F.kurtosis("_e") + 3).alias("kurtosis"), F.sum(x).alias("_sx"),
        F.sum(F.col(x) * F.col(x)).alias("_sxx"))
    n = F.col("n").cast("double")
    jb = n / 6 * (F.col("skew") * F.col("skew")
                  + (F.col("kurtosis") - 3) * (F.col("kurtosis") - 3) / 4)
    zs, zk = _skew_z(F.col("skew"), n), _kurt_z(F.col("kurtosis"), n)
    k2 = zs * zs + zk * zk
    tr = n + F.col("_sxx")
    det = n * F.col("_sxx") - F.col("_sx") * F.col("_sx")
    disc = F.sqrt(F.greatest(tr * tr / 4 - det, F.lit(0.0)))
    cond = F.sqrt(F.try_divide(tr / 2 + disc, tr / 2 - disc))
    return agg.select(*by, F.col("n").cast("long"),
                      F.try_divide(F.col("_sdd"), F.col("_see")).alias("durbin_watson"),
                      "skew", "kurtosis", jb.alias("jarque_bera"), F.exp(-jb / 2).alias("jb_p"),
                      F.when(n >= 8, k2).alias("omnibus"), F.when(n >= 8, F.exp(-k2 / 2)).alias("omnibus_p"),
                      cond.alias("condition_number"))
