"""Dense least squares with dummy columns, used as a brute-force check of the solver."""

import numpy as np
import pandas as pd


def dense_fit(pdf: pd.DataFrame, entity: list[str], period: str, xs: list[str], y: str,
              exposure: str | None = None, ref=None, correction: str = "cr1"):
    ent = pdf[entity].astype(str).agg("|".join, axis=1)
    periods = sorted(pdf[period].unique())
    cols, names = [], []
    for x in xs:
        cols.append(pdf[x].to_numpy(float))
        names.append(x)
    base = ref if exposure is not None else periods[0]
    for t in periods:
        if t != base:
            cols.append((pdf[period] == t).to_numpy(float))
            names.append(f"period:{t}")
    if exposure is not None:
        for t in periods:
            if t != ref:
                cols.append(pdf[exposure].to_numpy(float) * (pdf[period] == t).to_numpy(float))
                names.append(f"exposure:{t}")
    q = len(cols)
    for e in sorted(ent.unique()):
        cols.append((ent == e).to_numpy(float))
    X = np.column_stack(cols)
    yv = pdf[y].to_numpy(float)
    n, k = X.shape
    xtx_inv = np.linalg.pinv(X.T @ X)
    beta = xtx_inv @ X.T @ yv
    e = yv - X @ beta
    meat = np.zeros((k, k))
    for g in ent.unique():
        m = (ent == g).to_numpy()
        s = X[m].T @ e[m]
        meat += np.outer(s, s)
    groups = ent.nunique()
    c = n / (n - k) if correction == "panel" else groups / (groups - 1) * (n - 1) / (n - k)
    v = c * xtx_inv @ meat @ xtx_inv
    return names, beta[:q], np.sqrt(np.diag(v))[:q], float(e @ e), n, k
