"""Column conforming, row filters and reshaping used across the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def conform(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename a source's columns to canonical names and drop the rest."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def complete_cases(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows where every listed column is non-null (and not NaN for doubles)."""
    cond = F.lit(True)
    types = dict(df.dtypes)
    for c in cols:
        ok = F.col(c).isNotNull()
        if types.get(c) in ("double", "float"):
            ok = ok & ~F.isnan(F.col(c))
        cond = cond & ok
    return df.filter(cond)


def period_range(df: DataFrame, col: str, start=None, end=None, before=None) -> DataFrame:
    """Rows with ``start <= col <= end`` (either bound optional), or ``col < before``."""
    c = F.col(col)
    cond = F.lit(True)
    if start is not None:
        cond = cond & (c >= F.lit(start))
    if end is not None:
        cond = cond & (c <= F.lit(end))
    if before is not None:
        cond = cond & (c < F.lit(before))
    return df.filter(cond)


def widen(df: DataFrame, key: list[str], pivot_col: str, names: list[str],
          values: list[str]) -> DataFrame:
    """One row per key with ``<value>_<name>`` columns, one pivot (one shuffle).

    ``names`` are listed explicitly so Spark needs no pass to find them.
    """
    wide = df.groupBy(*key).pivot(pivot_col, names).agg(*[F.first(v).alias(v) for v in values])
    cols = [F.col(f"{n}_{v}" if len(values) > 1 else n).alias(f"{v}_{n}") for n in names for v in values]
    return wide.select(*key, *cols)
