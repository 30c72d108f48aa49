"""Statistical series and index quotes: parsing, monthly resampling, alignment,
pre-cutoff line fits and their inverse calibration.

Series are kept long, as (name, month, value); alignment on one month axis is a
join of that long table to a (name, month) grid, never one join per series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelspark.functions.columns import (
    month_start, parse_decimal, parse_grouped_long, parse_grouped_number, safe_div,
)
from panelspark.operators.ols import fit_line, line_inference, prediction_ranges, residual_diagnostics
from panelspark.operators.panel import latest_value, month_spine, resample_monthly
from panelspark.operators.partners import best_partner
from panelspark.plans.dates import OLS_CUTOFF
from panelspark.session import fresh_dir, materialize
from panelspark.sources.releases import published
from panelspark.sources.store import load_model, save_model
from panelspark.sources.tables import read_table


def _quote_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    q = read_table(spark, data_dir, "quotes").distinct()
    return q.withColumn("_date", F.try_to_date(F.trim("trade_date"), "MMM d, yyyy"))


def quote_dividends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dividend lines, reported apart from prices: symbol, date and amount."""
    q = _quote_lines(spark, data_dir)
    div = q.filter(F.trim("open").endswith("Dividend"))
    return div.select("symbol", F.col("_date").alias("trade_date"),
                      parse_decimal(F.regexp_extract("open", r"^\s*([0-9.,]+)", 1)).alias("amount"))


def quote_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One monthly closing level per symbol from text quotes.

    Price lines are those whose open parses as a number and whose close is set;
    exact repeated lines count once; within a month the latest trade date wins.
    """
    q = _quote_lines(spark, data_dir)
    price = q.filter(parse_grouped_number("open").isNotNull() & F.col("close").isNotNull()
                     & F.col("_date").isNotNull())
    line = F.struct(F.col("_date").alias("d"), parse_grouped_number("close").alias("close"),
                    F.when(F.trim("volume") == "-", F.lit(None).cast("long"))
                    .otherwise(parse_grouped_long("volume")).alias("volume"))
    out = price.groupBy("symbol", month_start("_date").alias("month")).agg(F.max(line).alias("_l"))
    return out.select("symbol", "month", F.col("_l.close").alias("close"),
                      F.col("_l.volume").alias("volume"))


QUOTE_INGEST_SQL = """
WITH q AS (SELECT DISTINCT * FROM quotes),
p AS (SELECT symbol, strptime(trim(trade_date), '%b %-d, %Y')::DATE AS d,
             TRY_CAST(replace(trim(close), ',', '') AS DOUBLE) AS close,
             CASE WHEN trim(volume) = '-' THEN NULL
                  ELSE TRY_CAST(replace(trim(volume), ',', '') AS BIGINT) END AS volume
      FROM q
      WHERE TRY_CAST(replace(trim(open), ',', '') AS DOUBLE) IS NOT NULL AND close IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY symbol, date_trunc('month', d)
                                   ORDER BY d DESC, close DESC, volume DESC) AS rn FROM p)
SELECT symbol, date_trunc('month', d)::DATE AS month, close, volume FROM r WHERE rn = 1
"""


def series_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly statistical series parsed from text: one row per series and month.

    '.' and '' are missing; a month reported more than once gets the mean of its
    parsed values and ``n_rows`` > 1 (the repeat flag).
    """
    s = read_table(spark, data_dir, "series_obs").filter(F.col("freq") == "M")
    return (s.groupBy("series_id", month_start("observation_date").alias("month"))
            .agg(F.avg(parse_decimal("value")).alias("value"),
                 F.count(F.lit(1)).alias("n_rows")))


SERIES_INGEST_SQL = """
SELECT series_id, date_trunc('month', observation_date)::DATE AS month,
       avg(TRY_CAST(trim(value) AS DOUBLE)) AS value, count(*) AS n_rows
FROM series_obs WHERE freq = 'M' GROUP BY ALL
"""


def daily_series_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily series resampled to monthly means in percent, on a complete month spine.

    A 'fraction' value is multiplied by 100. Every month from the first to the last
    month with a row is present; a month with no value has a NULL mean.
    """
    s = read_table(spark, data_dir, "series_obs").filter(F.col("freq") == "D")
    pct = parse_decimal("value") * F.when(F.col("units") == "fraction", F.lit(100.0)).otherwise(1.0)
    return resample_monthly(s.withColumn("_v", pct), ["series_id"], "observation_date", "_v")


DAILY_MONTHLY_SQL = """
WITH s AS (SELECT series_id, observation_date, date_trunc('month', observation_date)::DATE AS month,
                  TRY_CAST(trim(value) AS DOUBLE) * CASE WHEN units = 'fraction' THEN 100 ELSE 1 END AS v
           FROM series_obs WHERE freq = 'D'),
c AS (SELECT series_id, month, avg(v) AS value,
             count(DISTINCT observation_date) FILTER (WHERE v IS NOT NULL) AS n_days
      FROM s GROUP BY ALL),
b AS (SELECT series_id, min(month) AS lo, max(month) AS hi FROM c GROUP BY ALL),
g AS (SELECT series_id, unnest(generate_series(lo, hi, INTERVAL 1 MONTH))::DATE AS month FROM b)
SELECT g.series_id, g.month, c.value, coalesce(c.n_days, 0) AS n_days
FROM g LEFT JOIN c USING (series_id, month)
"""


def monthly_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """All monthly values as (name, month, value, is_symbol): monthly series, daily series
    resampled to months, and quote closes under their symbols."""
    m = series_ingest(spark, data_dir).select(F.col("series_id").alias("name"), "month", "value")
    d = daily_series_monthly(spark, data_dir).select(F.col("series_id").alias("name"), "month", "value")
    q = quote_ingest(spark, data_dir).select(F.col("symbol").alias("name"), "month",
                                             F.col("close").alias("value"))
    return m.unionByName(d).withColumn("is_symbol", F.lit(False)).unionByName(q.withColumn("is_symbol", F.lit(True)))


MONTHLY_VALUES_SQL = f"""
SELECT series_id AS name, month, value FROM ({SERIES_INGEST_SQL})
UNION ALL SELECT series_id, month, value FROM ({DAILY_MONTHLY_SQL})
UNION ALL SELECT symbol, month, close FROM ({QUOTE_INGEST_SQL})
"""


def _names_frame(spark: SparkSession, names) -> DataFrame:
    return spark.createDataFrame([(n,) for n in names], "name string")


def align_series(spark: SparkSession, values: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Align series on one month axis: one row per (month, name), NULL where absent.

    Months are those where any chosen series has a row. The month axis is a short,
    bounded list (calendar months), expanded per name; values join on (name, month).
    """
    if names is not None:
        values = values.filter(F.col("name").isin(list(names)))
        name_df = _names_frame(spark, sorted(set(names)))
    else:
        name_df = values.select("name").distinct()
    months = [r[0] for r in values.select("month").distinct().orderBy("month").collect()]
    if not months:
        return spark.createDataFrame([], "month date, name string, value double")
    grid = name_df.select("name", F.explode(F.array(*[F.lit(m) for m in months])).alias("month"))
    return grid.join(values, ["name", "month"], "left").select("month", "name", "value")


@published("csv")
def series_alignment(spark: SparkSession, data_dir: str, names: list[str] | None = None) -> DataFrame:
    """Chosen series (all of them by default) side by side on one month axis, gaps kept."""
    return align_series(spark, monthly_values(spark, data_dir), names)


def _leads(spark: SparkSession, data_dir: str) -> tuple[str | None, str | None]:
    """The first symbol and the first monthly series."""
    symbol = read_table(spark, data_dir, "quotes").agg(F.min("symbol")).first()[0]
    return symbol, read_table(spark, data_dir, "series_obs").filter(F.col("freq") == "M").agg(F.min("series_id")).first()[0]


def lead_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pair of the first symbol and the first monthly series."""
    return spark.createDataFrame([_leads(spark, data_dir)], "x_name string, y_name string")


def default_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each quote symbol (x) against the lead monthly series (the first monthly id),
    and the lead symbol (the first symbol) against every statistical series.

    The pairs grow with symbols plus series, not their product.
    """
    symbol, series = _leads(spark, data_dir)
    pair = lambda table, x, y: read_table(spark, data_dir, table).select(x.alias("x_name"), y.alias("y_name")).distinct()
    return (pair("quotes", F.col("symbol"), F.lit(series).cast("string"))
            .union(pair("series_obs", F.lit(symbol).cast("string"), F.col("series_id"))).dropna().distinct())


def _pairs_frame(spark: SparkSession, data_dir: str, pairs) -> DataFrame:
    """The requested pairs (a list or a table of x_name and y_name), each once."""
    if pairs is None:
        return default_pairs(spark, data_dir)
    table = pairs if isinstance(pairs, DataFrame) else spark.createDataFrame(list(pairs), "x_name string, y_name string")
    return table.select("x_name", "y_name").distinct()


def paired_values(spark: SparkSession, data_dir: str, pairs=None) -> DataFrame:
    """(x_name, y_name, month, x_value, y_value) for months where both are non-null.

    In the default pairs one side is always a lead, which has a value a month at most. Those
    few rows are sent to every task, so that nothing is shuffled by the name of a lead.
    """
    v = monthly_values(spark, data_dir).filter(F.col("value").isNotNull())
    side = lambda rows, s: rows.select(F.col("name").alias(f"{s}_name"), "month", F.col("value").alias(f"{s}_value"))
    columns = ["x_name", "y_name", "month", "x_value", "y_value"]
    if pairs is not None:
        return (_pairs_frame(spark, data_dir, pairs).join(side(v, "x"), "x_name").join(side(v, "y"), ["y_name", "month"])
                .select(columns))
    v = materialize(spark, v, "monthly-values")
    symbol, series = _leads(spark, data_dir)
    lead = lambda name, s: F.broadcast(side(v.filter(F.col("name") == F.lit(name)), s))
    by_symbol = side(v.filter("is_symbol"), "x").join(lead(series, "y"), "month").select(columns)
    by_series = side(v.filter("not is_symbol"), "y").join(lead(symbol, "x"), "month").select(columns)
    return by_symbol.union(by_series.filter(~F.col("y_name").eqNullSafe(F.lit(series))))


FIT_SCHEMA = T.StructType([T.StructField(n, t) for n, t in [
    ("x_name", T.StringType()), ("y_name", T.StringType()), ("n", T.LongType()),
    ("intercept", T.DoubleType()), ("slope", T.DoubleType()), ("r2", T.DoubleType()),
    ("sxx", T.DoubleType()), ("syy", T.DoubleType()), ("sxy", T.DoubleType()),
    ("mean_x", T.DoubleType()), ("mean_y", T.DoubleType())]])


def fit_pairs(spark: SparkSession, data_dir: str, pairs=None, cutoff=OLS_CUTOFF) -> DataFrame:
    """OLS of y on x per pair over months strictly before the cutoff (full co-moments)."""
    pv = paired_values(spark, data_dir, pairs)
    fit = fit_line(pv.filter(F.col("month") < F.lit(cutoff)), ["x_name", "y_name"], "x_value", "y_value")
    return (_pairs_frame(spark, data_dir, pairs).join(fit, ["x_name", "y_name"], "left")
            .withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))
            .select(*[f.name for f in FIT_SCHEMA.fields]))


def _stored_fit(spark: SparkSession, data_dir: str, pairs, model_path: str | None, cutoff=OLS_CUTOFF,
                store_path: str | None = None) -> DataFrame:
    """The line parameters in ``model_path``; without one they are fitted, stored and read back."""
    if model_path is None:
        model_path = store_path or fresh_dir(spark, "pre_cutoff_ols") + "/model"
        save_model(fit_pairs(spark, data_dir, pairs, cutoff), model_path)
    return load_model(spark, model_path, FIT_SCHEMA)


def pre_cutoff_ols(spark: SparkSession, data_dir: str, pairs=None, cutoff=OLS_CUTOFF,
                   model_path: str | None = None) -> DataFrame:
    """Line of y on x per pair before the cutoff: n, intercept, slope, r2.

    The parameters are stored in ``model_path`` (a fresh folder by default) for later scoring,
    and returned as read from there.
    """
    fit = _stored_fit(spark, data_dir, pairs, None, cutoff, store_path=model_path)
    return fit.select("x_name", "y_name", "n", "intercept", "slope", "r2")


def pre_cutoff_ols_inference(spark: SparkSession, data_dir: str, pairs=None,
                             cutoff=OLS_CUTOFF) -> DataFrame:
    """Classical inference per pair and term (intercept, slope) for the pre-cutoff fits."""
    return line_inference(fit_pairs(spark, data_dir, pairs, cutoff), ["x_name", "y_name"])


def pre_cutoff_ols_diagnostics(spark: SparkSession, data_dir: str, pairs=None,
                               cutoff=OLS_CUTOFF) -> DataFrame:
    """Residual diagnostics of each pre-cutoff line: Durbin-Watson, skewness,
    kurtosis, Jarque-Bera, omnibus normality test and condition number."""
    pv = paired_values(spark, data_dir, pairs).filter(F.col("month") < F.lit(cutoff))
    fit = fit_line(pv, ["x_name", "y_name"], "x_value", "y_value")
    return residual_diagnostics(pv, fit, ["x_name", "y_name"], "month", "x_value", "y_value")


def series_calibration(spark: SparkSession, data_dir: str, pairs=None,
                       model_path: str | None = None) -> DataFrame:
    """Each pair's y restated in x units by inverting the stored line, over all months.

    Parameters are read from ``model_path``; without one they are fitted, stored in
    a fresh folder under the session's state folder, and read back from there.
    """
    params = _stored_fit(spark, data_dir, pairs, model_path).select("x_name", "y_name", "intercept", "slope")
    pv = paired_values(spark, data_dir, params if pairs is None and model_path else pairs)
    return pv.join(params, ["x_name", "y_name"], "left").select("x_name", "y_name", "month", "x_value", "y_value",
                      safe_div(F.col("y_value") - F.col("intercept"),
                               F.when(F.col("slope") != 0, F.col("slope"))).alias("y_in_x_units"))


def series_divergence(spark: SparkSession, data_dir: str, pairs=None, model_path: str | None = None,
                      cutoff=OLS_CUTOFF) -> DataFrame:
    """Months since the cutoff in which y left the range that its earlier line on x predicts.

    The range holds a new value with a probability of 95%. It follows from the stored line
    parameters alone (see :func:`series_calibration`), so the months before the cutoff are
    not read again. Lines through fewer than three months have no range.
    """
    params = _stored_fit(spark, data_dir, pairs, model_path, cutoff)
    pv = paired_values(spark, data_dir, params if pairs is None and model_path else pairs)
    return prediction_ranges(pv.filter(F.col("month") >= F.lit(cutoff)), params, ["x_name", "y_name"], "x_value", "y_value").select(
        "x_name", "y_name", "month", "y_value", "expected", "lower", "upper",
        (F.col("y_value") - F.col("expected")).alias("gap"),
        ((F.col("y_value") < F.col("lower")) | (F.col("y_value") > F.col("upper"))).alias("outside"))


def best_tracking_symbol(spark: SparkSession, data_dir: str, min_months: int = 12, cutoff=OLS_CUTOFF) -> DataFrame:
    """For every statistical series the index symbol with the greatest squared correlation before the cutoff.

    All symbols are compared with all series, over the months that both have; a symbol needs
    ``min_months`` of them. Series without such a symbol have NULLs.
    """
    v = monthly_values(spark, data_dir).filter(F.col("value").isNotNull() & (F.col("month") < F.lit(cutoff)))
    side = lambda which: v.filter(which).select("name", "month", "value")
    best = best_partner(side("not is_symbol"), side("is_symbol"), "name", "month", "value", min_months)
    ids = read_table(spark, data_dir, "series_obs").select(F.col("series_id").alias("name")).distinct()
    return ids.join(best, "name", "left").select(F.col("name").alias("series_id"), F.col("partner").alias("symbol"), "n", "r2", "slope")


def series_latest_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest non-null monthly value per series or symbol, and its distance from 100."""
    last = latest_value(monthly_values(spark, data_dir), ["name"], "month", "value")
    return last.select("name", F.col("month").alias("last_month"), "value",
                       (F.col("value") - 100).alias("gap_from_100"))


LATEST_VALUE_SQL = f"""
SELECT name, month AS last_month, value, value - 100 AS gap_from_100
FROM (SELECT *, row_number() OVER (PARTITION BY name ORDER BY month DESC) AS rn
      FROM ({MONTHLY_VALUES_SQL}) WHERE value IS NOT NULL)
WHERE rn = 1
"""


def series_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months inside each series' span without a usable value: 'no_rows' when nothing
    is dated in the month, 'missing_value' when rows exist but none has a value."""
    s = read_table(spark, data_dir, "series_obs")
    cells = s.groupBy("series_id", month_start("observation_date").alias("month")).agg(
        F.count(F.lit(1)).alias("n_raw"), F.count(parse_decimal("value")).alias("n_val"))
    bounds = cells.groupBy("series_id").agg(F.min("month").alias("first_month"),
                                            F.max("month").alias("last_month"))
    full = month_spine(bounds, ["series_id"]).join(cells, ["series_id", "month"], "left")
    return (full.filter(F.coalesce("n_val", F.lit(0)) == 0)
            .select("series_id", "month",
                    F.when(F.col("n_raw").isNull(), F.lit("no_rows"))
                    .otherwise(F.lit("missing_value")).alias("reason")))


GAP_REPORT_SQL = """
WITH c AS (SELECT series_id, date_trunc('month', observation_date)::DATE AS month,
                  count(*) AS n_raw, count(TRY_CAST(trim(value) AS DOUBLE)) AS n_val
           FROM series_obs GROUP BY ALL),
b AS (SELECT series_id, min(month) AS lo, max(month) AS hi FROM c GROUP BY ALL),
g AS (SELECT series_id, unnest(generate_series(lo, hi, INTERVAL 1 MONTH))::DATE AS month FROM b)
SELECT g.series_id, g.month, CASE WHEN c.n_raw IS NULL THEN 'no_rows' ELSE 'missing_value' END AS reason
FROM g LEFT JOIN c USING (series_id, month)
WHERE coalesce(c.n_val, 0) = 0
"""


def series_repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly series dates reported more than once, and whether the texts disagree."""
    s = read_table(spark, data_dir, "series_obs").filter(F.col("freq") == "M")
    g = s.groupBy("series_id", "observation_date").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("value").alias("n_values"))
    return g.filter(F.col("n_rows") > 1).select(
        "series_id", "observation_date", "n_rows", F.col("n_values").cast("long"),
        (F.col("n_values") > 1).alias("conflict"))


REPEAT_REPORT_SQL = """
SELECT series_id, observation_date, count(*) AS n_rows, count(DISTINCT value) AS n_values,
       count(DISTINCT value) > 1 AS conflict
FROM series_obs WHERE freq = 'M' GROUP BY ALL HAVING count(*) > 1
"""


SERIES_ALIGNMENT_SQL = f"""
WITH v AS ({MONTHLY_VALUES_SQL}),
m AS (SELECT DISTINCT month FROM v), n AS (SELECT DISTINCT name FROM v)
SELECT m.month, n.name, v.value FROM m CROSS JOIN n LEFT JOIN v USING (month, name)
"""

_PAIRED_SQL = f"""
v AS ({MONTHLY_VALUES_SQL}),
p AS (SELECT DISTINCT symbol AS x_name,
             (SELECT min(series_id) FROM series_obs WHERE freq = 'M') AS y_name FROM quotes
      UNION
      SELECT DISTINCT (SELECT min(symbol) FROM quotes), series_id FROM series_obs),
pv AS (SELECT p.x_name, p.y_name, x.month, x.value AS x_value, y.value AS y_value
       FROM p JOIN v x ON x.name = p.x_name JOIN v y ON y.name = p.y_name AND y.month = x.month
       WHERE x.value IS NOT NULL AND y.value IS NOT NULL)"""

PRE_CUTOFF_OLS_SQL = f"""
WITH {_PAIRED_SQL},
f AS (SELECT x_name, y_name, count(*) AS n, regr_sxx(y_value, x_value) AS sxx,
             regr_syy(y_value, x_value) AS syy, regr_sxy(y_value, x_value) AS sxy,
             avg(x_value) AS mx, avg(y_value) AS my
      FROM pv WHERE month < DATE '2020-03-01' GROUP BY ALL)
SELECT p.x_name, p.y_name, coalesce(f.n, 0) AS n,
       CASE WHEN f.n >= 2 AND f.sxx > 0 THEN f.my - f.sxy / f.sxx * f.mx END AS intercept,
       CASE WHEN f.n >= 2 AND f.sxx > 0 THEN f.sxy / f.sxx END AS slope,
       CASE WHEN f.n >= 2 AND f.sxx > 0 AND f.syy > 0 THEN f.sxy * f.sxy / (f.sxx * f.syy) END AS r2
FROM p LEFT JOIN f USING (x_name, y_name)
"""

SERIES_CALIBRATION_SQL = f"""
WITH {_PAIRED_SQL}, fit AS ({PRE_CUTOFF_OLS_SQL})
SELECT pv.x_name, pv.y_name, pv.month, pv.x_value, pv.y_value,
       CASE WHEN fit.slope <> 0 THEN (pv.y_value - fit.intercept) / fit.slope END AS y_in_x_units
FROM pv JOIN fit USING (x_name, y_name)
"""


QUOTE_DIVIDENDS_SQL = r"""
SELECT symbol, try_strptime(trim(trade_date), '%b %-d, %Y')::DATE AS trade_date,
       TRY_CAST(trim(regexp_extract(open, '^\s*([0-9.,]+)', 1)) AS DOUBLE) AS amount
FROM (SELECT DISTINCT * FROM quotes)
WHERE trim(open) LIKE '%Dividend'
"""


def _omnibus_sql(s: str, k: str, n: str) -> str:
    """D'Agostino-Pearson K² from skewness ``s`` and kurtosis ``k`` (SQL expressions)."""
    y = f"({s} * sqrt(({n} + 1) * ({n} + 3) / (6.0 * ({n} - 2))))"
    beta2 = f"(3.0 * ({n} * {n} + 27 * {n} - 70) * ({n} + 1) * ({n} + 3) / (({n} - 2) * ({n} + 5) * ({n} + 7) * ({n} + 9)))"
    w2 = f"(-1 + sqrt(2 * ({beta2} - 1)))"
    yy = f"(CASE WHEN {y} = 0 THEN 1.0 ELSE {y} END)"
    alpha = f"sqrt(2 / ({w2} - 1))"
    zs = f"(1 / sqrt(0.5 * ln({w2})) * ln({yy} / {alpha} + sqrt(({yy} / {alpha}) * ({yy} / {alpha}) + 1)))"
    e = f"(3.0 * ({n} - 1) / ({n} + 1))"
    var = f"(24.0 * {n} * ({n} - 2) * ({n} - 3) / (({n} + 1) * ({n} + 1) * ({n} + 3) * ({n} + 5)))"
    x = f"(({k} - {e}) / sqrt({var}))"
    sb1 = (f"(6.0 * ({n} * {n} - 5 * {n} + 2) / (({n} + 7) * ({n} + 9)) * "
           f"sqrt(6.0 * ({n} + 3) * ({n} + 5) / ({n} * ({n} - 2) * ({n} - 3))))")
    a = f"(6.0 + 8.0 / {sb1} * (2.0 / {sb1} + sqrt(1 + 4.0 / ({sb1} * {sb1}))))"
    den = f"(1 + {x} * sqrt(2 / ({a} - 4.0)))"
    zk = f"(((1 - 2 / (9.0 * {a})) - sign({den}) * pow((1 - 2 / {a}) / abs({den}), 1.0 / 3)) / sqrt(2 / (9.0 * {a})))"
    return f"({zs} * {zs} + {zk} * {zk})"


RESIDUAL_DIAGNOSTICS_SQL = f"""
WITH {_PAIRED_SQL},
pre AS (SELECT * FROM pv WHERE month < DATE '2020-03-01'),
f AS (SELECT x_name, y_name, regr_intercept(y_value, x_value) AS a, regr_slope(y_value, x_value) AS b
      FROM pre GROUP BY ALL HAVING count(*) >= 2 AND regr_sxx(y_value, x_value) > 0),
e AS (SELECT pre.x_name, pre.y_name, pre.month, pre.x_value, pre.y_value - f.a - f.b * pre.x_value AS e
      FROM pre JOIN f USING (x_name, y_name)),
d AS (SELECT *, e - lag(e) OVER (PARTITION BY x_name, y_name ORDER BY month) AS de,
             e - avg(e) OVER (PARTITION BY x_name, y_name) AS c FROM e),
g AS (SELECT x_name, y_name, count(*)::DOUBLE AS n, sum(de * de) AS sdd, sum(e * e) AS see,
             avg(c * c) AS m2, avg(c * c * c) AS m3, avg(c * c * c * c) AS m4,
             sum(x_value) AS sx, sum(x_value * x_value) AS sxx
      FROM d GROUP BY ALL),
h AS (SELECT *, m3 / pow(m2, 1.5) AS skew, m4 / (m2 * m2) AS kurtosis,
             (n + sxx) / 2 AS half_tr, n * sxx - sx * sx AS det FROM g),
j AS (SELECT *, n / 6 * (skew * skew + (kurtosis - 3) * (kurtosis - 3) / 4) AS jb,
             {_omnibus_sql("skew", "kurtosis", "n")} AS k2,
             sqrt(greatest(half_tr * half_tr - det, 0)) AS disc FROM h)
SELECT x_name, y_name, n::BIGINT AS n, sdd / see AS durbin_watson, skew, kurtosis,
       jb AS jarque_bera, exp(-jb / 2) AS jb_p,
       CASE WHEN n >= 8 THEN k2 END AS omnibus, CASE WHEN n >= 8 THEN exp(-k2 / 2) END AS omnibus_p,
       sqrt((half_tr + disc) / (half_tr - disc)) AS condition_number
FROM j
"""
