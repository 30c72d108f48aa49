"""Statistics over entities: z-scores, medians, correlations, histograms, line fits.

Whole-table statistics are computed as a global aggregate (a single row) and
attached to the rows by a broadcast join of that one row, never with an
unpartitioned window, which would move every row into one task.
"""

from __future__ import annotations

import sys
from itertools import combinations, combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.functions.columns import safe_div


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row, as typed literals.

    ``one_row`` must be a global aggregate (exactly one row): its values are
    fetched (a few scalars) and become constants of the plan, so no join is needed.
    """
    rows = one_row.collect()
    if len(rows) != 1:
        raise ValueError("attach_scalars expects exactly one row")
    row = rows[0]
    return df.select("*", *[F.lit(row[f.name]).cast(f.dataType).alias(f.name)
                            for f in one_row.schema.fields])


def standardize(df: DataFrame, cols: list[str], prefix: str = "z_",
                keep: bool = True) -> DataFrame:
    """z = (x - mean) / sample sd, each over the rows where x is non-null.

    NULL stays NULL; a constant column (or a single value) gives NULL.
    """
    stats = df.agg(*[F.avg(c).alias(f"_m_{c}") for c in cols],
                   *[F.stddev_samp(c).alias(f"_s_{c}") for c in cols])
    out = attach_scalars(df, stats)
    for c in cols:
        out = out.withColumn(f"{prefix}{c}", safe_div(F.col(c) - F.col(f"_m_{c}"),
                                                      F.when(F.col(f"_s_{c}") > 0, F.col(f"_s_{c}"))))
    out = out.drop(*[f"_m_{c}" for c in cols], *[f"_s_{c}" for c in cols])
    return out if keep else out.drop(*cols)


def row_mean(cols: list[str]):
    """Row-wise mean of the non-null columns; NULL when all are NULL."""
    total = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in cols), F.lit(0.0))
    count = sum((F.col(c).isNotNull().cast("int") for c in cols), F.lit(0))
    return safe_div(total, count), count


def exact_median(df: DataFrame, col: str, buckets: int = 1024) -> float | None:
    """Exact median of the non-null values (mean of the two middle ones for an even
    count), without gathering all values in one task.

    Each pass counts the values in equal-width buckets of the current range and goes on
    with the bucket that holds the middle rank, until that bucket has a single value. A
    pass returns at most ``buckets`` rows, and every bucket it leaves out holds a value,
    so the search always ends.
    """
    value = F.col(col).cast("double")
    largest = sys.float_info.max
    vals = (df.filter(value.isNotNull() & ~F.isnan(value))
            .select(F.greatest(F.least(value, F.lit(largest)), F.lit(-largest)).alias("v")))
    n, lo, hi = vals.agg(F.count("v"), F.min("v"), F.max("v")).collect()[0]
    if not n:
        return None
    rank, below = (n + 1) // 2, 0
    while lo < hi:
        share = (F.col("v") / 2 - lo / 2) / (hi / 2 - lo / 2)
        bucket = F.least(F.floor(share * buckets), F.lit(buckets - 1)).alias("bucket")
        counts = (vals.filter(F.col("v").between(lo, hi)).groupBy(bucket)
                  .agg(F.count("v").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")).orderBy("bucket").collect())
        for r in counts:
            if below + r["n"] >= rank:
                lo, hi = r["lo"], r["hi"]
                break
            below += r["n"]
    if n % 2:
        return lo
    upto, following = vals.agg(F.count_if(F.col("v") <= lo), F.min(F.when(F.col("v") > lo, F.col("v")))).collect()[0]
    return lo if upto > rank else lo / 2 + following / 2


def median_split(df: DataFrame, col: str, out_col: str = "half", high: str = "high",
                 low: str = "low") -> DataFrame:
    """Label rows high if ``col >= exact median`` of the non-null values, else low.

    The exact median (mean of the two middle values for an even count) is taken
    over entities, and a NULL value falls to low.
    """
    med = exact_median(df, col)
    if med is None:
        return df.withColumn(out_col, F.lit(low))
    return df.withColumn(out_col, F.when(F.col(col) >= F.lit(med), F.lit(high)).otherwise(F.lit(low)))


def scale_to_max(df: DataFrame, col: str, top: float = 1.0, out_col: str = "scaled") -> DataFrame:
    """``col / max(col) * top``; NULL when the maximum is 0."""
    mx = df.agg(F.max(col).alias("_max"))
    return (attach_scalars(df, mx)
            .withColumn(out_col, safe_div(F.col(col), F.when(F.col("_max") != 0, F.col("_max")))
                        * F.lit(float(top)))
            .drop("_max"))


def _pair_rows(df: DataFrame, measures: list[str], extra: list[str] | None = None) -> DataFrame:
    """Long table of (measure_a, measure_b, a, b[, extra]) for unordered pairs a <= b."""
    extra = extra or []
    pairs = list(combinations_with_replacement(measures, 2))
    arr = F.array(*[F.struct(F.lit(a).alias("measure_a"), F.lit(b).alias("measure_b"),
                             F.col(a).cast("double").alias("a"), F.col(b).cast("double").alias("b"),
                             *[F.col(e).alias(e) for e in extra])
                    for a, b in pairs])
    return df.select(F.inline(arr))


def _mirror(df: DataFrame) -> DataFrame:
    """Unordered pair rows to ordered ones (adds (b, a) for a != b)."""
    swapped = (df.filter(F.col("measure_a") != F.col("measure_b"))
               .withColumnRenamed("measure_a", "_t").withColumnRenamed("measure_b", "measure_a")
               .withColumnRenamed("_t", "measure_b"))
    return df.unionByName(swapped)


def correlation_matrix(df: DataFrame, measures: list[str]) -> DataFrame:
    """Pearson r for every ordered pair, pairwise complete; NULL if < 2 rows or constant."""
    long = _pair_rows(df, measures)
    agg = (long.groupBy("measure_a", "measure_b")
           .agg(F.regr_count("b", "a").alias("n"),
                F.regr_sxy("b", "a").alias("sxy"), F.regr_sxx("b", "a").alias("sxx"),
                F.regr_syy("b", "a").alias("syy")))
    out = agg.select("measure_a", "measure_b", "n",
                     F.when(F.col("n") >= 2, safe_div(F.col("sxy"),
                            F.when((F.col("sxx") > 0) & (F.col("syy") > 0),
                                   F.sqrt(F.col("sxx") * F.col("syy"))))).alias("r"))
    return _mirror(out)


def weighted_covariance(df: DataFrame, measures: list[str], weight: str) -> DataFrame:
    """Weighted covariance and correlation for every ordered pair of measures.

    Over rows with both measures and the weight non-null and weight > 0:
    ``cov = sum w (a - ma)(b - mb) / sum w`` (no degrees-of-freedom correction),
    ``r = cov(a, b) / sqrt(cov(a, a) cov(b, b))`` on those same rows. Two passes
    (means, then centred sums) keep it numerically stable.
    """
    long = _pair_rows(df, measures, [weight]).filter(
        F.col("a").isNotNull() & F.col("b").isNotNull() & F.col(weight).isNotNull()
        & (F.col(weight) > 0))
    keys = ["measure_a", "measure_b"]
    means = long.groupBy(*keys).agg(
        F.count("*").alias("n"), F.sum(weight).alias("sw"),
        (F.sum(F.col(weight) * F.col("a")) / F.sum(weight)).alias("ma"),
        (F.sum(F.col(weight) * F.col("b")) / F.sum(weight)).alias("mb"))
    w = F.col(weight)
    da, db = F.col("a") - F.col("ma"), F.col("b") - F.col("mb")
    # one row per pair of measures
    cen = (long.join(F.broadcast(means), keys).groupBy(*keys)
           .agg(F.first("n").alias("n"), F.first("sw").alias("sw"),
                F.sum(w * da * db).alias("cab"), F.sum(w * da * da).alias("caa"),
                F.sum(w * db * db).alias("cbb")))
    out = cen.select(*keys, "n", (F.col("cab") / F.col("sw")).alias("cov"),
                     safe_div(F.col("cab"), F.when((F.col("caa") > 0) & (F.col("cbb") > 0),
                                                   F.sqrt(F.col("caa") * F.col("cbb")))).alias("r"))
    # pairs with no usable rows still get a row
    allp = df.sparkSession.createDataFrame(list(combinations_with_replacement(measures, 2)),
                                           "measure_a string, measure_b string")
    full = allp.join(out, keys, "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))
    return _mirror(full)


def histogram(df: DataFrame, measures: list[str], bins: int = 10) -> DataFrame:
    """Equal-width bins from min to max per measure; the last bin holds the max.

    One row per measure with a non-null value and bin 1..bins, empty bins included.
    """
    long = (df.select(F.inline(F.array(*[F.struct(F.lit(m).alias("measure"),
                                                  F.col(m).cast("double").alias("v"))
                                         for m in measures])))
            .filter(F.col("v").isNotNull()))
    rng = long.groupBy("measure").agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / bins
    # a value's bin is the number of lower edges it reaches, with the same edge
    # expressions that are reported, so bins and edges always agree
    edges_reached = sum((F.col("v") >= F.col("lo") + F.lit(k) * width).cast("int")
                        for k in range(1, bins))
    # one row per measure
    binned = (long.join(F.broadcast(rng), "measure")
              .withColumn("bin", F.when(F.col("hi") == F.col("lo"), F.lit(1))
                          .otherwise(F.lit(1) + edges_reached))
              .groupBy("measure", "bin").agg(F.count("*").alias("count")))
    spine = rng.select("measure", "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (spine.join(binned, ["measure", "bin"], "left")
            .select("measure", F.col("bin").cast("int").alias("bin"),
                    (F.col("lo") + (F.col("bin") - 1) * width).alias("lower"),
                    F.when(F.col("bin") == bins, F.col("hi"))
                    .otherwise(F.col("lo") + F.col("bin") * width).alias("upper"),
                    F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def line_fits(df: DataFrame, y: str, measures: list[str]) -> DataFrame:
    """Least-squares line of y on each measure, with r, r2 and the x range."""
    long = df.select(F.col(y).cast("double").alias("y"),
                     F.inline(F.array(*[F.struct(F.lit(m).alias("measure"),
                                                 F.col(m).cast("double").alias("x"))
                                        for m in measures])))
    ok = long.filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    agg = ok.groupBy("measure").agg(
        F.count("*").alias("n"), F.regr_sxx("y", "x").alias("sxx"), F.regr_syy("y", "x").alias("syy"),
        F.regr_sxy("y", "x").alias("sxy"), F.avg("x").alias("mx"), F.avg("y").alias("my"),
        F.min("x").alias("x_min"), F.max("x").alias("x_max"))
    good = (F.col("n") >= 2) & (F.col("sxx") > 0)
    slope = F.when(good, F.col("sxy") / F.col("sxx"))
    r = F.when(good & (F.col("syy") > 0), F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")))
    names = df.sparkSession.createDataFrame([(m,) for m in measures], "measure string")
    out = agg.select("measure", F.col("n").cast("long").alias("n"), slope.alias("slope"),
                     (F.col("my") - slope * F.col("mx")).alias("intercept"), r.alias("r"),
                     (r * r).alias("r2"), "x_min", "x_max")
    return (names.join(out, "measure", "left")
            .withColumn("n", F.coalesce("n", F.lit(0)).cast("long")))


def pair_lines(df: DataFrame, measures: list[str]) -> DataFrame:
    """Least-squares line between each two measures; the one listed first is x.

    One row per pair, also for a pair without complete rows. Slope and intercept are NULL
    for fewer than two complete rows or a constant x.
    """
    def line(x, y):
        known = F.when(F.col(x).isNotNull() & F.col(y).isNotNull(), F.col(x))
        return F.struct(F.lit(x).alias("x_name"), F.lit(y).alias("y_name"), F.count(known).alias("n"),
                        F.regr_slope(y, x).alias("slope"), F.regr_intercept(y, x).alias("intercept"),
                        F.min(known).alias("x_min"), F.max(known).alias("x_max"))
    return df.agg(F.array(*[line(x, y) for x, y in combinations(measures, 2)]).alias("lines")).select(F.inline("lines"))


def weighted_line(df: DataFrame, x: str, y: str, w: str, power: float = 2.0) -> DataFrame:
    """Weighted least-squares line minimising ``sum w**power * residual**2``.

    One row: slope and intercept. ``power=2`` matches a fit whose weights scale
    residuals (as in polynomial fitting with weights); ``power=1`` is ordinary WLS.
    """
    ww = F.pow(F.col(w), F.lit(power))
    rows = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull() & F.col(w).isNotNull())
    m = rows.agg(F.sum(ww).alias("sw"), F.sum(ww * F.col(x)).alias("swx"),
                 F.sum(ww * F.col(y)).alias("swy"))
    mx, my = F.col("swx") / F.col("sw"), F.col("swy") / F.col("sw")
    c = (attach_scalars(rows, m)
         .agg(F.sum(ww * (F.col(x) - mx) * (F.col(y) - my)).alias("sxy"),
              F.sum(ww * (F.col(x) - mx) * (F.col(x) - mx)).alias("sxx"),
              F.first(mx).alias("mx"), F.first(my).alias("my")))
    slope = safe_div(F.col("sxy"), F.when(F.col("sxx") > 0, F.col("sxx")))
    return c.select(slope.alias("slope"), (F.col("my") - slope * F.col("mx")).alias("intercept"))


def weighted_rollup(df: DataFrame, key: list[str], measures: list[str], weight: str) -> DataFrame:
    """Weighted mean of each measure per group, masking missing values per measure.

    ``sum(x*w) / sum(w)`` over rows where x and w are both non-null (NULL if none),
    plus the group's total non-null weight (0 if none).
    """
    w = F.col(weight)
    aggs = []
    for m in measures:
        x = F.col(m)
        both = x.isNotNull() & w.isNotNull()
        aggs.append(safe_div(F.sum(F.when(both, x * w)),
                             F.sum(F.when(both, w))).alias(m))
    aggs.append(F.coalesce(F.sum(w), F.lit(0.0)).alias(weight))
    return df.groupBy(*key).agg(*aggs)


def weighted_mean(df: DataFrame, x: str, w: str, by: list[str] | None = None,
                  out_col: str = "weighted_mean") -> DataFrame:
    """``sum(w x) / sum(w)`` per group over rows where x and w are both non-null."""
    rows = df.filter(F.col(x).isNotNull() & F.col(w).isNotNull())
    agg = safe_div(F.sum(F.col(w) * F.col(x)), F.sum(F.col(w))).alias(out_col)
    return rows.groupBy(*(by or [])).agg(agg)


def confidence_band(df: DataFrame, beta: str = "beta", se: str = "se", z: float = 1.96) -> DataFrame:
    """Adds ``lower = beta - z se`` and ``upper = beta + z se`` (NULL with a NULL se)."""
    return (df.withColumn("lower", F.col(beta) - F.lit(z) * F.col(se))
            .withColumn("upper", F.col(beta) + F.lit(z) * F.col(se)))
