"""Occupation tables: employment weights, harmonised scores and sector labels.

Scores arrive from five sources in three code systems. Old-system sources are
carried to new codes through the crosswalk, fine task codes are rolled up to
seven characters, and the five are put side by side with one pivot (a single
shuffle) rather than a chain of outer joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.operators.codes import classify_codes, prefix_rollup, remap_codes, rule_matches
from panelspark.plans.dates import DEFAULT_SECTOR
from panelspark.sources.releases import published
from panelspark.sources.tables import read_table

# The five score sources, in output column order.
SOURCES = ["ability_overlap", "observed_usage", "genai_tasks", "task_rating", "applicability"]
# Sources whose codes are in the old system and go through the crosswalk.
OLD_CODE_SOURCES = ["ability_overlap", "genai_tasks"]
# Sources already on new codes.
NEW_CODE_SOURCES = ["observed_usage", "applicability"]
# Source with fine codes, rolled up to their first 7 characters.
FINE_CODE_SOURCE = "task_rating"


def _national_detailed(spark: SparkSession, data_dir: str, industry: str | None = "000000") -> DataFrame:
    e = read_table(spark, data_dir, "employment").filter(F.col("o_group") == "detailed")
    return e if industry is None else e.filter(F.col("naics") == industry)


def occupation_weights(spark: SparkSession, data_dir: str, industry: str | None = "000000") -> DataFrame:
    """Employment per detailed occupation in one industry (cross-industry by
    default; ``None`` keeps every industry row and takes the largest count per
    code); suppressed counts are NULL."""
    e = _national_detailed(spark, data_dir, industry)
    return e.groupBy("occ_code").agg(
        F.min("occ_title").alias("occ_title"),
        F.max(F.trim("tot_emp").try_cast("long")).cast("double").alias("tot_emp"))


OCCUPATION_WEIGHTS_SQL = """
SELECT occ_code, min(occ_title) AS occ_title, max(TRY_CAST(trim(tot_emp) AS BIGINT))::DOUBLE AS tot_emp
FROM employment WHERE o_group = 'detailed' AND naics = '000000' GROUP BY occ_code
"""


def _scores(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    return read_table(spark, data_dir, "exposure_scores").filter(F.col("source") == source)


def scores_to_new_codes(spark: SparkSession, data_dir: str, source: str = "ability_overlap") -> DataFrame:
    """An old-code source restated on new codes: splits copy, merges average."""
    xw = read_table(spark, data_dir, "code_crosswalk")
    out = remap_codes(_scores(spark, data_dir, source), xw)
    return out.select(F.lit(source).alias("source"), "occ_code", "score", "n_rows")


SCORES_TO_NEW_CODES_SQL = """
WITH s AS (SELECT * FROM exposure_scores WHERE source = 'ability_overlap'),
x AS (SELECT DISTINCT code_from, code_to FROM code_crosswalk)
SELECT 'ability_overlap' AS source, coalesce(x.code_to, s.occ_code) AS occ_code,
       avg(s.score) AS score, count(*) AS n_rows
FROM s LEFT JOIN x ON s.occ_code = x.code_from GROUP BY ALL
"""


def task_rating_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine task ratings averaged up to seven-character occupation codes."""
    return prefix_rollup(_scores(spark, data_dir, FINE_CODE_SOURCE), "occ_code", 7, "score") \
        .select("occ_code", "score", "n_rows")


TASK_RATING_ROLLUP_SQL = """
SELECT substr(occ_code, 1, 7) AS occ_code, avg(score) AS score, count(*) AS n_rows
FROM exposure_scores WHERE source = 'task_rating' GROUP BY ALL
"""


def harmonised_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long table (source, occ_code, score): one row per source and new code.

    One scan of the scores and one join to the distinct crosswalk pairs: old-system
    codes take every new code they map to (or keep their own), fine task codes are
    cut to seven characters, new-system codes stay as they are; then one mean per
    source and code.
    """
    scores = read_table(spark, data_dir, "exposure_scores")
    xw = read_table(spark, data_dir, "code_crosswalk").select("code_from", "code_to").distinct()
    is_old = F.col("source").isin(OLD_CODE_SOURCES)
    paired = scores.join(xw, is_old & (scores["occ_code"] == xw["code_from"]), "left")
    code = (F.when(is_old, F.coalesce(F.col("code_to"), F.col("occ_code")))
            .when(F.col("source") == FINE_CODE_SOURCE, F.substring("occ_code", 1, 7))
            .otherwise(F.col("occ_code")))
    return (paired.filter(F.col("source").isin(SOURCES))
            .groupBy("source", code.alias("occ_code")).agg(F.avg("score").alias("score")))


HARMONISED_SCORES_SQL = """
WITH x AS (SELECT DISTINCT code_from, code_to FROM code_crosswalk),
o AS (SELECT s.source, coalesce(x.code_to, s.occ_code) AS occ_code, s.score
      FROM exposure_scores s LEFT JOIN x ON s.occ_code = x.code_from
      WHERE s.source IN ('ability_overlap', 'genai_tasks')),
f AS (SELECT source, substr(occ_code, 1, 7) AS occ_code, score FROM exposure_scores
      WHERE source = 'task_rating'),
n AS (SELECT source, occ_code, score FROM exposure_scores
      WHERE source IN ('observed_usage', 'applicability'))
SELECT source, occ_code, avg(score) AS score
FROM (SELECT * FROM o UNION ALL SELECT * FROM f UNION ALL SELECT * FROM n) GROUP BY ALL
"""


def occupation_score_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five sources side by side, one row per new occupation code."""
    long = harmonised_scores(spark, data_dir)
    return long.groupBy("occ_code").pivot("source", SOURCES).agg(F.first("score")) \
        .select("occ_code", *[F.col(s).cast("double").alias(s) for s in SOURCES])


SCORE_MATRIX_SQL = f"""
SELECT occ_code, {', '.join(f"max(score) FILTER (WHERE source = '{s}') AS {s}" for s in SOURCES)}
FROM ({HARMONISED_SCORES_SQL}) GROUP BY occ_code
"""


def score_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source, the harmonised codes that have no national detailed employment row.

    It reports and never fails.
    """
    long = harmonised_scores(spark, data_dir).select("source", "occ_code")
    w = occupation_weights(spark, data_dir).select("occ_code")
    return long.join(w, "occ_code", "left_anti").select("source", "occ_code")


COVERAGE_AUDIT_SQL = f"""
SELECT DISTINCT h.source, h.occ_code FROM ({HARMONISED_SCORES_SQL}) h
WHERE h.occ_code NOT IN (SELECT occ_code FROM employment
                         WHERE o_group = 'detailed' AND naics = '000000')
"""


def national_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (occ_code, occ_title) of national detailed employment rows."""
    return _national_detailed(spark, data_dir).select("occ_code", "occ_title").distinct()


def label_codes(spark: SparkSession, data_dir: str, codes: DataFrame) -> DataFrame:
    """Add the sector label to a frame of national detailed codes (``occ_code``)."""
    rules = read_table(spark, data_dir, "sector_rules")
    return classify_codes(codes, rules, DEFAULT_SECTOR)


@published()
def sector_code_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each national detailed code labelled with a sector: exact rule, else the
    longest prefix rule, else the default label."""
    rules = read_table(spark, data_dir, "sector_rules")
    return classify_codes(national_codes(spark, data_dir), rules, DEFAULT_SECTOR) \
        .select("occ_code", "occ_title", "sector_name")


SECTOR_MAPPING_SQL = """
WITH c AS (SELECT DISTINCT occ_code, occ_title FROM employment
           WHERE o_group = 'detailed' AND naics = '000000')
SELECT c.occ_code, c.occ_title,
       coalesce(
         (SELECT sector_name FROM sector_rules r WHERE r.kind = 'exact' AND r.pattern = c.occ_code),
         (SELECT sector_name FROM sector_rules r WHERE r.kind = 'prefix' AND length(r.pattern) = 5 AND r.pattern = substr(c.occ_code, 1, 5)),
         (SELECT sector_name FROM sector_rules r WHERE r.kind = 'prefix' AND length(r.pattern) = 4 AND r.pattern = substr(c.occ_code, 1, 4)),
         (SELECT sector_name FROM sector_rules r WHERE r.kind = 'prefix' AND length(r.pattern) = 3 AND r.pattern = substr(c.occ_code, 1, 3)),
         (SELECT sector_name FROM sector_rules r WHERE r.kind = 'prefix' AND length(r.pattern) = 2 AND r.pattern = substr(c.occ_code, 1, 2)),
         'General Management') AS sector_name
FROM c
"""


def sector_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of national detailed codes per sector label, largest first."""
    m = sector_code_mapping.compute(spark, data_dir)
    return (m.groupBy("sector_name").agg(F.count_distinct("occ_code").alias("n_codes"))
            .select("sector_name", F.col("n_codes").cast("long"))
            .orderBy(F.desc("n_codes"), "sector_name"))


SECTOR_CODE_COUNTS_SQL = f"""
SELECT sector_name, count(DISTINCT occ_code) AS n_codes FROM ({SECTOR_MAPPING_SQL}) GROUP BY ALL
ORDER BY n_codes DESC, sector_name
"""


def sector_rule_overlap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per code: whether an exact rule matches, the longest matching prefix, which
    kind decides, and the label assigned."""
    rules = read_table(spark, data_dir, "sector_rules")
    m = rule_matches(national_codes(spark, data_dir).select("occ_code").distinct(), rules)
    has_exact = F.coalesce(F.col("has_exact"), F.lit(False))
    return m.select(
        "occ_code", has_exact.alias("has_exact"), F.col("longest_prefix").cast("int"),
        F.when(has_exact, F.lit("exact")).when(F.col("longest_prefix").isNotNull(), F.lit("prefix"))
        .otherwise(F.lit("default")).alias("decided_by"),
        F.coalesce(F.col("label"), F.lit(DEFAULT_SECTOR)).alias("sector_name"))


def crosswalk_change_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the crosswalk carries each old code: missing, split, merge, same or renumbered."""
    xw = read_table(spark, data_dir, "code_crosswalk").select("code_from", "code_to").distinct()
    scores = read_table(spark, data_dir, "exposure_scores")
    old = (scores.filter(F.col("source").isin(OLD_CODE_SOURCES)).select(F.col("occ_code").alias("old_code"))
           .unionByName(xw.select(F.col("code_from").alias("old_code"))).distinct())
    fan_in = xw.groupBy("code_to").agg(F.count_distinct("code_from").alias("_sources"))
    per_old = (xw.join(fan_in, "code_to")
               .groupBy(F.col("code_from").alias("old_code"))
               .agg(F.count_distinct("code_to").alias("n_targets"),
                    F.max("code_to").alias("_target"), F.max("_sources").alias("_sources")))
    j = old.join(per_old, "old_code", "left")
    n = F.coalesce(F.col("n_targets"), F.lit(0))
    kind = (F.when(n == 0, F.lit("missing")).when(n > 1, F.lit("split"))
            .when(F.col("_sources") > 1, F.lit("merge"))
            .when(F.col("_target") == F.col("old_code"), F.lit("same"))
            .otherwise(F.lit("renumbered")))
    return j.select("old_code", n.cast("long").alias("n_targets"), kind.alias("kind"))


CROSSWALK_CHANGE_TYPES_SQL = """
WITH x AS (SELECT DISTINCT code_from, code_to FROM code_crosswalk),
o AS (SELECT occ_code AS old_code FROM exposure_scores WHERE source IN ('ability_overlap', 'genai_tasks')
      UNION SELECT code_from FROM x),
fi AS (SELECT code_to, count(DISTINCT code_from) AS nsrc FROM x GROUP BY ALL),
p AS (SELECT x.code_from AS old_code, count(DISTINCT x.code_to) AS n_targets,
             max(x.code_to) AS target, max(fi.nsrc) AS nsrc
      FROM x JOIN fi USING (code_to) GROUP BY ALL)
SELECT o.old_code, coalesce(p.n_targets, 0) AS n_targets,
       CASE WHEN coalesce(p.n_targets, 0) = 0 THEN 'missing'
            WHEN p.n_targets > 1 THEN 'split'
            WHEN p.nsrc > 1 THEN 'merge'
            WHEN p.target = o.old_code THEN 'same' ELSE 'renumbered' END AS kind
FROM o LEFT JOIN p USING (old_code)
"""


RULE_OVERLAP_SQL = """
WITH c AS (SELECT DISTINCT occ_code FROM employment WHERE o_group = 'detailed' AND naics = '000000'),
m AS (SELECT c.occ_code,
             EXISTS (SELECT 1 FROM sector_rules r WHERE r.kind = 'exact' AND r.pattern = c.occ_code) AS has_exact,
             (SELECT max(length(r.pattern)) FROM sector_rules r
              WHERE r.kind = 'prefix' AND length(r.pattern) IN (2, 3, 4, 5)
                AND r.pattern = substr(c.occ_code, 1, length(r.pattern)))::INTEGER AS longest_prefix
      FROM c)
SELECT m.occ_code, m.has_exact, m.longest_prefix,
       CASE WHEN m.has_exact THEN 'exact' WHEN m.longest_prefix IS NOT NULL THEN 'prefix'
            ELSE 'default' END AS decided_by,
       s.sector_name
FROM m JOIN (""" + SECTOR_MAPPING_SQL + """) s USING (occ_code)
"""
