"""The best partner of every series among many others, by squared correlation.

All series of one kind are compared with all of the other kind. Each side is dealt into
groups of bounded size, and one task compares a group with a group by matrix products, with masks
where values are missing: no row is formed per pair and period.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GROUP_SERIES = 1024  # series of one side that a task holds, on average
FLAT = 1e-6          # variance, in squared units of a series, below which sums are taken anew
TIE = 1e-9           # squared correlations this close to the greatest count as equal


def _matrix(lists: pd.DataFrame, periods: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Values in standard units with 0 where missing, the mask of present ones, and the units."""
    row = np.repeat(np.arange(len(lists)), lists["periods"].map(len))
    at = np.array([periods[p] for own in lists["periods"] for p in own], int)
    values, mask = np.zeros((2, len(lists), len(periods)))
    values[row, at], mask[row, at] = np.concatenate(lists["values"].to_list()), 1
    values = (values - (values.sum(axis=1) / mask.sum(axis=1))[:, None]) * mask
    unit = np.abs(values).max(axis=1)
    unit[unit == 0] = 1
    return values / unit[:, None], mask, unit


def _compared(series: pd.DataFrame, others: pd.DataFrame, least: int) -> pd.DataFrame:
    """For each series the partners that may be its best, given that partners elsewhere may correlate more."""
    columns = ["name", "partner", "n", "r2", "slope"]
    if series.empty or others.empty:
        return pd.DataFrame(columns=columns)
    others = others.sort_values("name", ignore_index=True)
    periods = {p: i for i, p in enumerate(sorted({p for side in (series, others) for own in side["periods"] for p in own}))}
    (y, my, uy), (x, mx, ux) = _matrix(series, periods), _matrix(others, periods)
    n = my @ mx.T
    size = np.maximum(n, 1)
    sy, sx = y @ mx.T, my @ x.T
    syy, sxx = (y * y) @ mx.T - sy * sy / size, my @ (x * x).T - sx * sx / size
    sxy = y @ x.T - sy * sx / size
    able = n >= max(least, 2)
    # where a side hardly varies, the differences above are mostly rounding
    for i, j in np.argwhere(able & ((syy < FLAT * n) | (sxx < FLAT * n))):
        both = (my[i] * mx[j]) > 0
        a, b = y[i, both], x[j, both]
        able[i, j] = a.min() < a.max() and b.min() < b.max()
        a, b = a - a.mean(), b - b.mean()
        syy[i, j], sxx[i, j], sxy[i, j] = a @ a, b @ b, a @ b
    with np.errstate(divide="ignore", invalid="ignore"):
        r2, slope = np.where(able, sxy * sxy / (syy * sxx), -1.0), sxy / sxx * uy[:, None] / ux
    found = []
    for i, row in enumerate(r2):
        near = np.flatnonzero(able[i] & (row >= row.max() - TIE))
        # of partners in text order, a later one matters only if it correlates more than all before
        near = near[row[near] > np.maximum.accumulate(np.concatenate([[-1.0], row[near]]))[:-1]]
        found += [(series["name"].iat[i], others["name"].iat[j], int(n[i, j]), row[j], slope[i, j]) for j in near]
    return pd.DataFrame(found, columns=columns)


def best_partner(series: DataFrame, others: DataFrame, name: str, period: str, value: str, least: int) -> DataFrame:
    """For each series of the first table the one of the second with the greatest squared correlation.

    Both tables are long, with a value per name and period. Only periods count in which both
    have a value; there must be ``least`` of them, and neither side may be constant over them. Returns
    name, partner, n, r2 and slope (of the least-squares line of the series on its
    partner). Partners within 1e-9 of the greatest tie, and the first in text order wins.
    Series without a partner are left out.
    """
    lists = lambda t: t.groupBy(F.col(name).alias("name")).agg(F.collect_list(F.struct(F.col(period).alias("p"), F.col(value).alias("v"))).alias("own")) \
        .select("name", F.col("own.p").alias("periods"), F.col("own.v").alias("values"))
    count = lambda t: -(-t.select(name).distinct().count() // GROUP_SERIES) or 1
    rows, columns = count(series), count(others)
    group = lambda n: F.pmod(F.xxhash64("name"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    one = lists(series).withColumn("row", group(rows)).withColumn("column", every(columns))
    two = lists(others).withColumn("column", group(columns)).withColumn("row", every(rows))
    found = one.groupBy("row", "column").cogroup(two.groupBy("row", "column")).applyInPandas(
        lambda a, b: _compared(a, b, least), "name string, partner string, n long, r2 double, slope double")
    greatest = F.max("r2").over(Window.partitionBy("name"))
    return (found.withColumn("greatest", greatest).where(F.col("r2") >= F.col("greatest") - TIE)
            .groupBy("name").agg(F.min_by(F.struct("partner", "n", "r2", "slope"), "partner").alias("best")).select("name", "best.*"))
