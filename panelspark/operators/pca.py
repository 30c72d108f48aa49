"""First principal component of a few standardised measures over entities."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_component(df: DataFrame, key: list[str], cols: list[str], anchor: str,
                    out_col: str = "pc1") -> tuple[DataFrame, float | None]:
    """First principal component of the z-scores of ``cols`` over complete rows.

    The k x k correlation matrix is one Spark aggregation; only that matrix reaches
    the driver for the eigen-decomposition. The component is signed so it
    correlates positively with ``anchor`` and rescaled to mean 0 and population
    standard deviation 1. Returns (rows of complete entities with the component,
    share of variance = top eigenvalue / sum of eigenvalues). Incomplete rows are
    left out; rescaling any measure by a positive constant changes nothing.
    """
    k = len(cols)
    full = df
    for c in cols:
        full = full.filter(F.col(c).isNotNull())
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)]
    aggs += [F.stddev_samp(c).alias(f"s{i}") for i, c in enumerate(cols)]
    aggs += [F.corr(a, b).alias(f"r{i}_{j}") for i, a in enumerate(cols)
             for j, b in enumerate(cols) if i < j]
    st = full.agg(*aggs).collect()[0].asDict()
    n = st["n"]
    sds = [st[f"s{i}"] for i in range(k)]
    if n < 2 or any(s is None or s == 0 for s in sds):
        return full.select(*key, F.lit(None).cast("double").alias(out_col)), None
    r = np.eye(k)
    for i in range(k):
        for j in range(i + 1, k):
            r[i, j] = r[j, i] = st[f"r{i}_{j}"]
    vals, vecs = np.linalg.eigh(r)
    lam, v = float(vals[-1]), vecs[:, -1]
    a = cols.index(anchor)
    if v[a] < 0:
        v = -v
    share = lam / float(vals.sum())
    # sample variance of sum v_j z_j is lam; divide by the population sd.
    scale = np.sqrt(lam * (n - 1) / n)
    expr = sum((F.lit(float(v[i] / scale)) * (F.col(c) - F.lit(float(st[f"m{i}"])))
                / F.lit(float(sds[i])) for i, c in enumerate(cols)), F.lit(0.0))
    return full.select(*key, expr.alias(out_col)), share
