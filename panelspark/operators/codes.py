"""Hierarchical occupation codes: crosswalks, prefix roll-ups and rule labelling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Prefix lengths a rule may use, longest (most specific) first.
PREFIX_LENGTHS = (5, 4, 3, 2)


def remap_codes(scores: DataFrame, crosswalk: DataFrame, code_col: str = "occ_code",
                score_col: str = "score") -> DataFrame:
    """Restate scores on new codes through a crosswalk.

    Each row pairs with every distinct (code_from, code_to) whose code_from is its
    code (a split copies the score); a row with no pair keeps its own code. One row
    per new code: the mean of the non-null scores paired to it (a merge averages)
    and the number of paired rows.
    """
    xw = crosswalk.select("code_from", "code_to").distinct()
    paired = scores.join(xw, scores[code_col] == xw["code_from"], "left")
    new = F.coalesce(F.col("code_to"), F.col(code_col))
    return (paired.groupBy(new.alias(code_col))
            .agg(F.avg(score_col).alias(score_col), F.count(F.lit(1)).alias("n_rows")))


def prefix_rollup(df: DataFrame, code_col: str, length: int, value_col: str) -> DataFrame:
    """Truncate codes to ``length`` characters and average the values."""
    return (df.groupBy(F.substring(code_col, 1, length).alias(code_col))
            .agg(F.avg(value_col).alias(value_col), F.count(F.lit(1)).alias("n_rows")))


def rule_matches(codes: DataFrame, rules: DataFrame, code_col: str = "occ_code") -> DataFrame:
    """Per code: whether an exact rule matches, the longest matching prefix length,
    and the label of each.

    Each code is expanded into its candidate keys (the full code, then its 5-, 4-,
    3- and 2-character prefixes) and joined once to the rule table on the key; the
    most specific match wins in a single aggregation per code.
    """
    cand = codes.select(code_col, F.explode(F.array(
        F.struct(F.col(code_col).alias("key"), F.lit("exact").alias("kind"), F.lit(99).alias("rank")),
        *[F.struct(F.substring(code_col, 1, n).alias("key"), F.lit("prefix").alias("kind"),
                   F.lit(n).alias("rank")) for n in PREFIX_LENGTHS])).alias("c")).select(code_col, "c.*")
    r = rules.select(F.col("pattern").alias("key"), "kind",
                     F.length("pattern").alias("plen"), F.col("sector_name").alias("label"))
    hit = cand.join(r, ["key", "kind"]).filter(
        (F.col("kind") == "exact") | (F.col("plen") == F.col("rank")))
    agg = hit.groupBy(code_col).agg(
        F.max(F.when(F.col("kind") == "exact", F.lit(True))).alias("has_exact"),
        F.max(F.when(F.col("kind") == "prefix", F.col("rank"))).alias("longest_prefix"),
        F.max_by(F.col("label"), F.col("rank")).alias("label"))
    return codes.join(agg, code_col, "left")


def classify_codes(codes: DataFrame, rules: DataFrame, default: str,
                   code_col: str = "occ_code", out_col: str = "sector_name") -> DataFrame:
    """Label each code: exact rule, else longest prefix rule, else ``default``."""
    m = rule_matches(codes, rules, code_col)
    return m.withColumn(out_col, F.coalesce(F.col("label"), F.lit(default))) \
            .drop("label", "has_exact", "longest_prefix")
