"""Sector exposure: employment-weighted scores per sector, their first principal
component, and descriptive statistics across sectors."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.operators.pca import first_component
from panelspark.operators.stats import (
    correlation_matrix, histogram, median_split, pair_lines, row_mean, scale_to_max, standardize,
    weighted_covariance, weighted_rollup,
)
from panelspark.plans.occupations import (
    OCCUPATION_WEIGHTS_SQL, SCORE_MATRIX_SQL, SECTOR_MAPPING_SQL, SOURCES, label_codes,
    occupation_score_matrix, occupation_weights,
)
from panelspark.session import local_copy
from panelspark.sources.releases import published
from panelspark.sources.tables import read_table, stored_conf

MEASURES = SOURCES + ["pc1"]
ANCHOR = "ability_overlap"
# The score listed first is the x of a line between two of them.
PAIR_ORDER = ["ability_overlap", "observed_usage", "applicability", "genai_tasks", "task_rating"]


def sector_weighted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employment-weighted mean of each score per sector, masked per score, and the
    sector's total weight."""
    m = occupation_score_matrix(spark, data_dir)
    w = occupation_weights(spark, data_dir).select("occ_code", F.col("tot_emp").alias("weight"))
    rows = label_codes(spark, data_dir, m.join(w, "occ_code"))
    return weighted_rollup(rows, ["sector_name"], SOURCES, "weight")


def _first_component(scores: DataFrame) -> tuple[DataFrame, float | None]:
    return first_component(scores, ["sector_name"], SOURCES, ANCHOR)


def exposure_first_component(spark: SparkSession, data_dir: str) -> DataFrame:
    """First principal component of the five sector scores and its share of variance."""
    pcs, share = _first_component(sector_weighted_scores(spark, data_dir))
    return pcs.select("sector_name", "pc1", F.lit(share).cast("double").alias("variance_share"))


def exposure_index(scores: DataFrame) -> DataFrame:
    """Weighted sector scores plus ``pc1`` (NULL for sectors missing a score)."""
    pcs, _ = _first_component(scores)
    return scores.join(pcs, "sector_name", "left").select(
        "sector_name", *SOURCES, "weight", "pc1")


@published()
def sector_exposure_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per sector: five weighted scores, total weight and ``pc1``.

    ``score_coverage_audit`` lists source codes that carry no employment weight.
    """
    stored = spark.conf.get(stored_conf("sector_exposure_index", data_dir), None)
    if stored:
        return spark.read.parquet(stored)
    return local_copy(exposure_index(local_copy(sector_weighted_scores(spark, data_dir))))


def exposure_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """z-scores of the five sector scores across sectors (sample sd)."""
    z = standardize(sector_weighted_scores(spark, data_dir), SOURCES)
    return z.select("sector_name", *[f"z_{s}" for s in SOURCES])


def exposure_composite_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-wise mean of each sector's available z-scores."""
    z = exposure_standardize(spark, data_dir)
    mean, count = row_mean([f"z_{s}" for s in SOURCES])
    return z.select("sector_name", mean.alias("composite"), count.cast("int").alias("n_measures"))


def exposure_median_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """High or low exposure at the exact median of pc1 (ties high, NULL low)."""
    idx = sector_exposure_index.compute(spark, data_dir)
    return median_split(idx, "pc1").select("sector_name", "pc1", "half")


def exposure_weight_scaling(spark: SparkSession, data_dir: str, top: float = 1.0) -> DataFrame:
    """Sector weights scaled so the largest equals ``top``."""
    idx = sector_exposure_index.compute(spark, data_dir)
    return scale_to_max(idx, "weight", top).select("sector_name", "weight", "scaled")


def exposure_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation for all 25 ordered pairs of the five sector scores."""
    return correlation_matrix(sector_weighted_scores(spark, data_dir), SOURCES) \
        .select("measure_a", "measure_b", F.col("n").cast("long"), "r")


def weighted_exposure_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employment-weighted covariance and correlation for all 36 ordered pairs of
    the five scores and pc1."""
    return weighted_covariance(sector_exposure_index.compute(spark, data_dir), MEASURES, "weight") \
        .select("measure_a", "measure_b", F.col("n").cast("long"), "cov", "r")


def exposure_pair_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line between each two of the five sector scores; sectors count equally."""
    return pair_lines(sector_weighted_scores(spark, data_dir), PAIR_ORDER)


def exposure_histogram(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Equal-width bins per exposure measure across sectors, empty bins included."""
    return histogram(sector_exposure_index.compute(spark, data_dir), MEASURES, bins)


def unscored_panel_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sectors that publish postings but have no pc1, and scored sectors that never publish."""
    p = read_table(spark, data_dir, "posting_index").select("sector_name").distinct() \
        .withColumn("_p", F.lit(True))
    e = (sector_exposure_index.compute(spark, data_dir).filter(F.col("pc1").isNotNull())
         .select("sector_name").distinct().withColumn("_e", F.lit(True)))
    j = p.join(e, "sector_name", "full")
    return (j.filter(F.col("_p").isNull() | F.col("_e").isNull())
            .select("sector_name", F.when(F.col("_e").isNull(), F.lit("no_score"))
                    .otherwise(F.lit("no_postings")).alias("side")))


def _weighted_sql(s: str) -> str:
    both = f"{s} IS NOT NULL AND weight IS NOT NULL"
    return (f"sum({s} * weight) FILTER (WHERE {both}) / "
            f"nullif(sum(weight) FILTER (WHERE {both}), 0) AS {s}")


WEIGHTED_SCORES_SQL = f"""
WITH m AS ({SCORE_MATRIX_SQL}), w AS ({OCCUPATION_WEIGHTS_SQL}), s AS ({SECTOR_MAPPING_SQL}),
r AS (SELECT s.sector_name, m.*, w.tot_emp AS weight
      FROM m JOIN w USING (occ_code) JOIN s USING (occ_code))
SELECT sector_name, {', '.join(_weighted_sql(s) for s in SOURCES)},
       coalesce(sum(weight), 0)::DOUBLE AS weight
FROM r GROUP BY sector_name
"""

STANDARDIZE_SQL = f"""
SELECT sector_name, {', '.join(
    f"({s} - avg({s}) OVER ()) / nullif(stddev_samp({s}) OVER (), 0) AS z_{s}" for s in SOURCES)}
FROM ({WEIGHTED_SCORES_SQL})
"""

COMPOSITE_MEAN_SQL = f"""
SELECT sector_name,
       ({' + '.join(f"coalesce(z_{s}, 0)" for s in SOURCES)}) /
       nullif({' + '.join(f"(z_{s} IS NOT NULL)::INT" for s in SOURCES)}, 0) AS composite,
       ({' + '.join(f"(z_{s} IS NOT NULL)::INT" for s in SOURCES)})::INTEGER AS n_measures
FROM ({STANDARDIZE_SQL})
"""

CORRELATION_MATRIX_SQL = "WITH t AS (" + WEIGHTED_SCORES_SQL + ")\n" + "\nUNION ALL\n".join(
    f"""SELECT '{a}' AS measure_a, '{b}' AS measure_b, regr_count({b}, {a}) AS n,
       CASE WHEN regr_count({b}, {a}) >= 2 AND regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0
            THEN regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})) END AS r
FROM t""" for a in SOURCES for b in SOURCES)

WEIGHT_SCALING_SQL = f"""
SELECT sector_name, weight, weight / nullif(max(weight) OVER (), 0) * 1.0 AS scaled
FROM ({WEIGHTED_SCORES_SQL})
"""


PAIR_LINES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{x}' AS x_name, '{y}' AS y_name, regr_count({y}, {x})::BIGINT AS n,
       CASE WHEN regr_sxx({y}, {x}) > 0 THEN regr_slope({y}, {x}) END AS slope,
       CASE WHEN regr_sxx({y}, {x}) > 0 THEN regr_intercept({y}, {x}) END AS intercept,
       min({x}) FILTER (WHERE {y} IS NOT NULL) AS x_min, max({x}) FILTER (WHERE {y} IS NOT NULL) AS x_max
FROM ({WEIGHTED_SCORES_SQL})""" for x, y in combinations(PAIR_ORDER, 2))


UNSCORED_SECTORS_SQL = f"""
WITH p AS (SELECT DISTINCT sector_name FROM posting_index),
e AS (SELECT sector_name FROM ({WEIGHTED_SCORES_SQL})
      WHERE {' AND '.join(f"{s} IS NOT NULL" for s in SOURCES)})
SELECT coalesce(p.sector_name, e.sector_name) AS sector_name,
       CASE WHEN e.sector_name IS NULL THEN 'no_score' ELSE 'no_postings' END AS side
FROM p FULL JOIN e ON p.sector_name = e.sector_name
WHERE p.sector_name IS NULL OR e.sector_name IS NULL
"""


def _pc1_sql() -> str:
    """SQL of pc1 per sector: z-scores of the complete sectors, the top eigenvector of
    their correlation matrix by power iteration, signed to the anchor, rescaled to
    population sd 1; also the variance share."""
    k = len(SOURCES)
    idx = range(k)
    corr = ", ".join(f"corr({SOURCES[i]}, {SOURCES[j]}) AS r{i}{j}" for i in idx for j in idx if i < j)

    def r(i, j):
        return "1.0::DOUBLE" if i == j else (f"r{min(i, j)}{max(i, j)}")

    step = ", ".join(" + ".join(f"{r(i, j)} * v{j}" for j in idx) + f" AS w{i}" for i in idx)
    norm = "sqrt(" + " + ".join(f"w{i} * w{i}" for i in idx) + ")"
    start = ", ".join(f"{1.0 - 0.1 * i}::DOUBLE AS v{i}" for i in idx)
    lam = " + ".join(f"v{i} * ({' + '.join(f'{r(i, j)} * v{j}' for j in idx)})" for i in idx)
    complete = " AND ".join(f"{s} IS NOT NULL" for s in SOURCES)
    zsum = " + ".join(f"sg * v{i} * (c.{SOURCES[i]} - st.m{i}) / st.s{i}" for i in idx)
    return f"""
WITH RECURSIVE s AS ({WEIGHTED_SCORES_SQL}),
c AS (SELECT * FROM s WHERE {complete}),
st AS (SELECT count(*) AS n, {', '.join(f'avg({x}) AS m{i}, stddev_samp({x}) AS s{i}' for i, x in enumerate(SOURCES))} FROM c),
r AS (SELECT {corr} FROM c),
it AS (SELECT 0 AS i, {start}
       UNION ALL
       SELECT i + 1, {', '.join(f'w{j} / {norm}' for j in idx)}
       FROM (SELECT it.i, {step} FROM it, r) WHERE i < 400),
v AS (SELECT it.*, r.*, CASE WHEN v0 < 0 THEN -1.0 ELSE 1.0 END AS sg, {lam} AS lam
      FROM it, r WHERE i = 400)
SELECT c.sector_name, ({zsum}) / sqrt(v.lam * (st.n - 1) / st.n) AS pc1,
       v.lam / {k}.0::DOUBLE AS variance_share
FROM c, st, v
"""


FIRST_COMPONENT_SQL = _pc1_sql()

EXPOSURE_INDEX_SQL = f"""
SELECT s.*, p.pc1 FROM ({WEIGHTED_SCORES_SQL}) s LEFT JOIN ({FIRST_COMPONENT_SQL}) p USING (sector_name)
"""

MEDIAN_SPLIT_SQL = f"""
WITH e AS ({EXPOSURE_INDEX_SQL})
SELECT sector_name, pc1,
       CASE WHEN pc1 >= (SELECT median(pc1) FROM e) THEN 'high' ELSE 'low' END AS half
FROM e
"""

HISTOGRAM_SQL = f"""
WITH e AS ({EXPOSURE_INDEX_SQL}),
l AS ({' UNION ALL '.join(f"SELECT '{m}' AS measure, {m}::DOUBLE AS v FROM e" for m in SOURCES + ['pc1'])}),
b AS (SELECT measure, min(v) AS lo, max(v) AS hi FROM l WHERE v IS NOT NULL GROUP BY measure),
h AS (SELECT l.measure,
             CASE WHEN b.hi = b.lo THEN 1
                  ELSE 1 + {' + '.join(f"(l.v >= b.lo + {k} * ((b.hi - b.lo) / 10))::INTEGER" for k in range(1, 10))} END AS bin
      FROM l JOIN b USING (measure) WHERE l.v IS NOT NULL),
g AS (SELECT b.measure, b.lo, b.hi, x.bin FROM b, (SELECT unnest(range(1, 11)) AS bin) x)
SELECT g.measure, g.bin::INTEGER AS bin, g.lo + (g.bin - 1) * ((g.hi - g.lo) / 10) AS lower,
       CASE WHEN g.bin = 10 THEN g.hi ELSE g.lo + g.bin * ((g.hi - g.lo) / 10) END AS upper,
       (SELECT count(*) FROM h WHERE h.measure = g.measure AND h.bin = g.bin) AS count
FROM g
"""

WEIGHTED_CORRELATION_SQL = f"WITH e AS ({EXPOSURE_INDEX_SQL})\n" + "\nUNION ALL\n".join(
    f"""SELECT '{a}' AS measure_a, '{b}' AS measure_b, count(*) AS n,
       CASE WHEN count(*) > 0 THEN sum(weight * ({a} - ma) * ({b} - mb)) / sum(weight) END AS cov,
       CASE WHEN sum(weight * ({a} - ma) * ({a} - ma)) > 0 AND sum(weight * ({b} - mb) * ({b} - mb)) > 0
            THEN sum(weight * ({a} - ma) * ({b} - mb))
                 / sqrt(sum(weight * ({a} - ma) * ({a} - ma)) * sum(weight * ({b} - mb) * ({b} - mb))) END AS r
FROM (SELECT *, sum(weight * {a}) OVER () / sum(weight) OVER () AS ma,
             sum(weight * {b}) OVER () / sum(weight) OVER () AS mb
      FROM e WHERE {a} IS NOT NULL AND {b} IS NOT NULL AND weight IS NOT NULL AND weight > 0)"""
    for a in MEASURES for b in MEASURES)
