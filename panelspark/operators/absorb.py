"""Least squares with absorbed entity and period effects, clustered by entity.

Model, for row r of entity g in period t::

    y_r = x_r' b + sum_{s != ref} c_s * z_g * 1[t = s] + a_g + d_t + e_r

with any number of row-level regressors x, an optional entity-level exposure z
interacted with every period but a reference one (an event study), and one or
more outcomes sharing the design.

How it runs (Frisch-Waugh-Lovell):

1. Spark reduces rows to (entity, period) cells holding counts, means and
   covariances (a hash aggregation with map-side combine, so a hot entity
   costs no more than a cold one). Means are taken from the values before any
   product is formed, so a large common level of y costs no precision.
2. Cells are hash-partitioned by entity and sorted, and each task reads them a
   batch at a time. It builds, with NumPy, the
   entity-demeaned normal equations of its entities: the period dummies and
   interactions are expanded implicitly from the cell counts, so no dense
   design matrix and no pairs of rows are ever formed.
3. The q x q partial sums are added up by a Spark aggregation, and only that
   system (q = regressors + 2 x periods at most) reaches the driver to be solved.
4. A second task pass forms each entity's score vector and the sum of their
   outer products for the cluster-robust sandwich.

Periods are calendar months or weeks, so their number stays small; entities and rows may grow.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = "k int, v double"


@dataclass
class Design:
    xs: list[str]
    ys: list[str]
    periods: list
    ref_index: int | None          # reference period (no interaction), or None
    has_exposure: bool
    base_index: int = 0            # period whose dummy is dropped
    dpos: np.ndarray = field(init=False)
    ipos: np.ndarray = field(init=False)
    names: list[str] = field(init=False)

    def __post_init__(self):
        p, T = len(self.xs), len(self.periods)
        self.dpos = np.full(T, -1, dtype=np.int64)
        self.ipos = np.full(T, -1, dtype=np.int64)
        names = list(self.xs)
        pos = p
        for t in range(T):
            if t != self.base_index:
                self.dpos[t] = pos
                names.append(f"period:{self.periods[t]}")
                pos += 1
        if self.has_exposure:
            for t in range(T):
                if t != self.ref_index:
                    self.ipos[t] = pos
                    names.append(f"exposure:{self.periods[t]}")
                    pos += 1
        self.names = names

    @property
    def q(self) -> int:
        return len(self.names)


@dataclass
class FixedEffectsFit:
    names: list[str]
    coef: np.ndarray               # q x k
    se: np.ndarray | None          # q x k
    n: int
    n_entities: int
    n_periods: int
    k_params: int
    ssr: np.ndarray                # k
    tss_within: np.ndarray         # k: sum of squares of y demeaned within entity
    design: Design
    normal: np.ndarray             # entity-demeaned X'X (q x q)
    rhs: np.ndarray                # entity-demeaned X'y (q x k)
    yy: np.ndarray                 # entity-demeaned y'y (k)
    solution: np.ndarray           # q x k: one least-squares solution, undetermined columns included
    cov: list | None = None        # clustered covariance of all slopes, per outcome

    def ssr_of(self, idx: list[int]) -> np.ndarray:
        """SSR of the model restricted to the columns ``idx`` (same rows)."""
        m = self.normal[np.ix_(idx, idx)]
        b = self.rhs[idx]
        beta = np.linalg.pinv(m, rcond=1e-12, hermitian=True) @ b
        return self.yy - 2 * np.einsum("qk,qk->k", beta, b) + np.einsum("qk,qr,rk->k", beta, m, beta)


def _independent_columns(m: np.ndarray, tol: float = 1e-10) -> tuple[list[int], list[int]]:
    """Linearly independent columns of the normal matrix, taken in order (slopes, then
    period effects, then exposure terms), and those of them whose coefficients the data
    determine: the ones that no dropped column could stand in for."""
    scale = np.sqrt(np.clip(np.diag(m), 0, None))
    usable = scale > tol * max(scale.max(), 1.0)
    unit = np.where(usable, scale, 1.0)
    scaled = m / np.outer(unit, unit)
    every = np.flatnonzero(usable).tolist()
    try:
        if (np.diag(np.linalg.cholesky(scaled[np.ix_(every, every)])) ** 2 > tol).all():
            return every, every
    except np.linalg.LinAlgError:
        pass  # some columns depend on others
    factor = np.zeros_like(m)  # rows of a Cholesky factor over the columns kept
    keep: list[int] = []
    for i in np.flatnonzero(usable):
        done = factor[:len(keep)]
        rest = scaled[i] - done[:, i] @ done
        if rest[i] > tol:
            factor[len(keep)] = rest / np.sqrt(rest[i])
            keep.append(int(i))
    dropped = [i for i in np.flatnonzero(usable) if i not in set(keep)]
    share = np.linalg.solve(scaled[np.ix_(keep, keep)], scaled[np.ix_(keep, dropped)])
    return keep, [i for i, row in zip(keep, share) if not (np.abs(row) > 1e-6).any()]


def _cxx(j, k):
    return f"_cxx_{j}_{k}" if j <= k else f"_cxx_{k}_{j}"


def _cell_arrays(pdf: pd.DataFrame, entity: list[str], design: Design, tindex: dict):
    """Counts, sums and cross-products per cell, of x and y less their entity's means."""
    p, k = len(design.xs), len(design.ys)
    eid = pdf.groupby(entity, sort=False, dropna=False).ngroup().to_numpy()
    t = pdf["_period"].map(tindex).to_numpy().astype(np.int64)
    n = pdf["_n"].to_numpy(dtype=float)
    ng = np.bincount(eid, weights=n)

    def columns(names, *shape):
        return pdf[names].to_numpy(dtype=float).reshape(len(pdf), *shape)

    def from_entity_mean(means):
        for _ in range(2):  # the second pass removes what rounding left of a large level
            total = np.stack([np.bincount(eid, weights=n * c) for c in means.T], axis=1) if means.size else np.zeros((len(ng), 0))
            means = means - (total / ng[:, None])[eid]
        return means

    mx = from_entity_mean(columns([f"_mx_{j}" for j in range(p)], p))
    my = from_entity_mean(columns([f"_my_{l}" for l in range(k)], k))
    cxx = columns([_cxx(j, m) for j in range(p) for m in range(p)], p, p)
    cxy = columns([f"_cxy_{j}_{l}" for j in range(p) for l in range(k)], p, k)
    cyy = columns([f"_cyy_{l}" for l in range(k)], k)
    z = pdf["_z"].to_numpy(dtype=float) if design.has_exposure else np.zeros(len(pdf))
    w = n[:, None, None]
    return (eid, t, n, n[:, None] * mx, w * (cxx + mx[:, :, None] * mx[:, None, :]),
            w * (cxy + mx[:, :, None] * my[:, None, :]), n[:, None] * my, n[:, None] * (cyy + my ** 2), z)


def _entity_sums(eid, n_ent, n, sx, z, dpos, ipos, q, p):
    s = np.zeros((n_ent, q))
    for j in range(p):
        s[:, j] = np.bincount(eid, weights=sx[:, j], minlength=n_ent)
    vd, vi = dpos >= 0, ipos >= 0
    np.add.at(s, (eid[vd], dpos[vd]), n[vd])
    np.add.at(s, (eid[vi], ipos[vi]), z[vi] * n[vi])
    ng = np.bincount(eid, weights=n, minlength=n_ent)
    return s, ng


def _whole_entities(batches, entity: list[str]):
    """The sorted cells of one task, a batch at a time, with no entity split over two."""
    held = None
    for pdf in batches:
        if not len(pdf):
            continue
        pdf = pdf if held is None else pd.concat([held, pdf], ignore_index=True)
        eid = pdf.groupby(entity, sort=False, dropna=False).ngroup()
        last = eid == eid.iloc[-1]
        if not last.all():
            yield pdf[~last]
        held = pdf[last]
    if held is not None:
        yield held


def _summed(block, entity: list[str]):
    """A task that adds up what ``block`` returns for all its entities."""
    def run(batches):
        total = None
        for pdf in _whole_entities(batches, entity):
            vec = block(pdf)
            total = vec if total is None else total + vec
        if total is not None:
            yield pd.DataFrame({"k": np.arange(len(total), dtype=np.int32), "v": total})
    return run


def _normal_partials(design: Design, entity: list[str], tindex: dict):
    p, k, q = len(design.xs), len(design.ys), design.q

    def _normal_block(pdf):
        eid, t, n, sx, sxx, sxy, sy, syy, z = _cell_arrays(pdf, entity, design, tindex)
        n_ent = int(eid.max()) + 1
        dpos, ipos = design.dpos[t], design.ipos[t]
        vd, vi = dpos >= 0, ipos >= 0
        both = vd & vi
        m = np.zeros((q, q))
        b = np.zeros((q, k))
        m[:p, :p] += sxx.sum(axis=0)
        b[:p] += sxy.sum(axis=0)
        for j in range(p):
            np.add.at(m[j], dpos[vd], sx[vd, j])
            np.add.at(m[:, j], dpos[vd], sx[vd, j])
            np.add.at(m[j], ipos[vi], z[vi] * sx[vi, j])
            np.add.at(m[:, j], ipos[vi], z[vi] * sx[vi, j])
        np.add.at(m, (dpos[vd], dpos[vd]), n[vd])
        np.add.at(m, (ipos[vi], ipos[vi]), z[vi] ** 2 * n[vi])
        np.add.at(m, (dpos[both], ipos[both]), z[both] * n[both])
        np.add.at(m, (ipos[both], dpos[both]), z[both] * n[both])
        np.add.at(b, dpos[vd], sy[vd])
        np.add.at(b, ipos[vi], z[vi, None] * sy[vi])
        s, ng = _entity_sums(eid, n_ent, n, sx, z, dpos, ipos, q, p)
        syg = np.zeros((n_ent, k))
        np.add.at(syg, eid, sy)
        m -= s.T @ (s / ng[:, None])
        b -= s.T @ (syg / ng[:, None])
        yy = syy.sum(axis=0) - (syg ** 2 / ng[:, None]).sum(axis=0)
        return np.concatenate([m.ravel(), b.ravel(), yy, [n.sum(), float(n_ent)]])

    return _summed(_normal_block, entity)


def _score_partials(design: Design, entity: list[str], tindex: dict, beta: np.ndarray):
    p, k, q = len(design.xs), len(design.ys), design.q
    beta_ext = np.vstack([beta, np.zeros((1, k))])

    def _score_block(pdf):
        eid, t, n, sx, sxx, sxy, sy, syy, z = _cell_arrays(pdf, entity, design, tindex)
        n_ent = int(eid.max()) + 1
        dpos, ipos = design.dpos[t], design.ipos[t]
        vd, vi = dpos >= 0, ipos >= 0
        gamma = beta_ext[np.where(vd, dpos, q)] + z[:, None] * beta_ext[np.where(vi, ipos, q)]
        bx = beta[:p]
        r_x = sxy - np.einsum("cjm,mk->cjk", sxx, bx) - sx[:, :, None] * gamma[:, None, :]
        rho = sy - sx @ bx - n[:, None] * gamma
        u = np.zeros((n_ent, q, k))
        for j in range(p):
            for l in range(k):
                u[:, j, l] = np.bincount(eid, weights=r_x[:, j, l], minlength=n_ent)
        np.add.at(u, (eid[vd], dpos[vd]), rho[vd])
        np.add.at(u, (eid[vi], ipos[vi]), z[vi, None] * rho[vi])
        s, ng = _entity_sums(eid, n_ent, n, sx, z, dpos, ipos, q, p)
        rho_g = np.zeros((n_ent, k))
        np.add.at(rho_g, eid, rho)
        u -= s[:, :, None] * (rho_g / ng[:, None])[:, None, :]
        return np.concatenate([(u[:, :, l].T @ u[:, :, l]).ravel() for l in range(k)])

    return _summed(_score_block, entity)


def _reduce(parts: DataFrame, size: int) -> np.ndarray:
    out = np.zeros(size)
    for row in parts.groupBy("k").agg(F.sum("v").alias("v")).collect():
        out[row["k"]] = row["v"]
    return out


def build_cells(rows: DataFrame, entity: list[str], period: str, xs: list[str], ys: list[str],
                exposure: str | None = None, grouped: tuple[str, str] | None = None) -> DataFrame:
    """Reduce complete rows to (entity, period) cells of counts, means and covariances.

    With ``grouped``, each row already stands for several with equal regressors: the two
    columns hold their number and the variance of the outcome, and the outcome is their mean.
    """
    need = xs + ys + ([exposure] if exposure else [])
    for c in need:
        rows = rows.filter(F.col(c).isNotNull() & ~F.isnan(F.col(c)))
    if grouped:
        flat = {f"_cxy_{j}_0": F.lit(0.0) for j in range(len(xs))} | {_cxx(j, m): F.lit(0.0) for j in range(len(xs)) for m in range(j, len(xs))}
        return rows.select(*entity, F.col(period).alias("_period"), F.col(grouped[0]).alias("_n"), F.col(ys[0]).alias("_my_0"),
                           F.col(grouped[1]).alias("_cyy_0"), *[F.col(x).alias(f"_mx_{j}") for j, x in enumerate(xs)],
                           *[v.alias(k) for k, v in flat.items()])
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [F.avg(x).alias(f"_mx_{j}") for j, x in enumerate(xs)]
    aggs += [F.avg(y).alias(f"_my_{l}") for l, y in enumerate(ys)]
    aggs += [F.covar_pop(xs[j], xs[m]).alias(_cxx(j, m)) for j in range(len(xs)) for m in range(j, len(xs))]
    aggs += [F.covar_pop(x, y).alias(f"_cxy_{j}_{l}") for j, x in enumerate(xs) for l, y in enumerate(ys)]
    aggs += [F.var_pop(y).alias(f"_cyy_{l}") for l, y in enumerate(ys)]
    if exposure:
        aggs.append(F.max(F.col(exposure)).alias("_z"))
    return rows.groupBy(*entity, F.col(period).alias("_period")).agg(*aggs)


def _sorted_cells(rows: DataFrame, entity: list[str], *columns) -> DataFrame:
    """Cells with all of an entity in one task, kept until the fit is done."""
    cells = build_cells(rows, entity, *columns)
    return cells.repartition(*entity).sortWithinPartitions(*entity).persist(StorageLevel.MEMORY_AND_DISK)


def _design(cells: DataFrame, xs: list[str], ys: list[str], exposure: str | None, ref_period) -> tuple[Design, dict]:
    """The columns of the fit and the number of each period.

    Without cells in the reference period no interaction is left out. They then add up to
    what the entity effects absorb, and none of them is determined.
    """
    periods = [r[0] for r in cells.select("_period").distinct().orderBy("_period").collect()]
    tindex = {v: i for i, v in enumerate(periods)}
    ref = tindex.get(ref_period) if exposure is not None else None
    return Design(xs, ys, periods, ref, exposure is not None, ref or 0), tindex


def _solved(design: Design, vec: np.ndarray) -> tuple[FixedEffectsFit, np.ndarray, list[int]]:
    """The fit without errors, the inverse of the normal matrix over the columns kept, and
    the columns that the rows don't determine. Those have NaN as their coefficient."""
    q, k = design.q, len(design.ys)
    m, b, yy, (n_obs, n_ent) = np.split(vec, np.cumsum([q * q, q * k, k]))
    m, b = m.reshape(q, q), b.reshape(q, k)
    keep, determined = _independent_columns(m) if m.any() else ([], [])
    h_inv = np.zeros((q, q))
    h_inv[np.ix_(keep, keep)] = np.linalg.inv(m[np.ix_(keep, keep)])
    solution = h_inv @ b
    ssr = yy - 2 * np.einsum("qk,qk->k", solution, b) + np.einsum("qk,qr,rk->k", solution, m, solution)
    loose = [i for i in range(q) if i not in determined]
    beta = solution.copy()
    beta[loose] = np.nan
    n_obs, n_ent = round(n_obs), round(n_ent)
    fit = FixedEffectsFit(design.names, beta, None, n_obs, n_ent, len(design.periods), n_ent + len(keep), ssr, yy, design, m, b, yy, solution)
    return fit, h_inv, loose


def _cluster_scale(fit: FixedEffectsFit, correction: str) -> float:
    """Factor of the cluster sandwich; NaN where it is undefined, as with one entity or no residual freedom."""
    left, groups = fit.n - fit.k_params, fit.n_entities
    if correction not in ("panel", "cr1"):
        raise ValueError(f"unknown correction {correction!r}")
    if left <= 0 or correction == "cr1" and groups < 2:
        return np.nan
    return fit.n / left if correction == "panel" else groups / (groups - 1) * (fit.n - 1) / left


def _add_errors(fit: FixedEffectsFit, h_inv: np.ndarray, loose: list[int], meat: np.ndarray, correction: str) -> None:
    """Clustered covariances and errors from the summed outer products of the entities' scores."""
    q, k = fit.solution.shape
    fit.cov = [_cluster_scale(fit, correction) * h_inv @ part @ h_inv for part in meat.reshape(k, q, q)]
    fit.se = np.stack([np.sqrt(np.clip(np.diag(v), 0, None)) for v in fit.cov], axis=1)
    fit.se[loose] = np.nan


def fit_fixed_effects(rows: DataFrame, entity: list[str], period: str, xs: list[str],
                      ys: list[str], exposure: str | None = None, ref_period=None,
                      correction: str = "panel", with_se: bool = True, grouped: tuple[str, str] | None = None) -> FixedEffectsFit:
    """Fit the model above and return coefficients, clustered errors and sums of squares.

    ``grouped`` names the columns of rows that each stand for several (see :func:`build_cells`).

    ``correction`` scales the cluster sandwich: 'panel' uses N/(N-K); 'cr1' uses
    G/(G-1) * (N-1)/(N-K). K counts entity and period effects and all slopes.
    Rows with a NULL or NaN in any used column are dropped first. Coefficients that the rows
    don't determine are NaN, as without any rows, and so are errors whose scale is undefined.
    """
    cells = _sorted_cells(rows, entity, period, xs, ys, exposure, grouped)
    try:
        design, tindex = _design(cells, xs, ys, exposure, ref_period)
        q, k = design.q, len(ys)
        fit, h_inv, loose = _solved(design, _reduce(cells.mapInPandas(_normal_partials(design, entity, tindex), PARTS), q * q + q * k + k + 2))
        if with_se:
            meat = _reduce(cells.mapInPandas(_score_partials(design, entity, tindex, fit.solution), PARTS), k * q * q)
            _add_errors(fit, h_inv, loose, meat, correction)
        return fit
    finally:
        cells.unpersist()


def _group_sums(cells: DataFrame, entity: list[str], group: str, parts: Callable) -> dict[object, np.ndarray]:
    """What ``parts(value)`` adds up over the entities of each value of the entity column ``group``.

    Each group's sum reaches the driver, so groups must be few, such as sectors or months.
    """
    def by_group(batches):
        for pdf in _whole_entities(batches, entity):
            for value, own in pdf.groupby(group, sort=False, dropna=False):
                for part in parts(value)([own]):
                    yield pd.DataFrame({"group": [value], "v": [part["v"].to_numpy()]})

    def added(batches):
        value = total = None
        for pdf in batches:
            for name, v in zip(pdf["group"], pdf["v"]):
                if total is not None and name != value:
                    yield pd.DataFrame({"group": [value], "v": [total]})
                    total = None
                value, total = name, v if total is None else total + v
        if total is not None:
            yield pd.DataFrame({"group": [value], "v": [total]})

    kind = f"group {cells.schema[group].dataType.simpleString()}, v array<double>"
    sums = cells.mapInPandas(by_group, kind).repartition("group").sortWithinPartitions("group").mapInPandas(added, kind)
    return {r["group"]: np.array(r["v"]) for r in sums.collect()}


def fit_each(rows: DataFrame, entity: list[str], group: str, period: str, xs: list[str], ys: list[str], exposure: str | None = None,
             ref_period=None, correction: str = "panel", with_se: bool = True,
             grouped: tuple[str, str] | None = None) -> dict[object, FixedEffectsFit]:
    """A fit of its own for the rows of each value of the column ``group``, all in the passes of a single fit.

    The arguments are those of :func:`fit_fixed_effects`. An entity in two groups has an effect
    in each, and so have the periods. Values of ``group`` must be few.
    """
    entity = [group, *entity]
    cells = _sorted_cells(rows, entity, period, xs, ys, exposure, grouped)
    try:
        design, tindex = _design(cells, xs, ys, exposure, ref_period)
        normal = _normal_partials(design, entity, tindex)
        solved = {value: _solved(design, vec) for value, vec in _group_sums(cells, entity, group, lambda _: normal).items()}
        if with_se:
            slopes = {value: fit.solution for value, (fit, *_) in solved.items()}
            meat = _group_sums(cells, entity, group, lambda value: _score_partials(design, entity, tindex, slopes[value]))
            for value, (fit, h_inv, loose) in solved.items():
                _add_errors(fit, h_inv, loose, meat[value], correction)
        return {value: fit for value, (fit, *_) in solved.items()}
    finally:
        cells.unpersist()


def fit_without_each(rows: DataFrame, entity: list[str], group: str, period: str, ys: list[str], exposure: str,
                     ref_period) -> tuple[FixedEffectsFit, dict[object, FixedEffectsFit]]:
    """The fit on all rows, and one for each value of the entity column ``group`` on the rows without it; no errors.

    The entity effects are absorbed entity by entity, so the normal equations of all rows are
    the sum of those of each group. They are formed once per group, and every fit adds up
    those of the other groups: the rows are passed over once for all fits.
    """
    cells = _sorted_cells(rows, entity, period, [], ys, exposure)
    try:
        design, tindex = _design(cells, [], ys, exposure, ref_period)
        normal = _normal_partials(design, entity, tindex)
        equations = _group_sums(cells, entity, group, lambda _: normal)
    finally:
        cells.unpersist()
    sums = np.array(list(equations.values())).reshape(len(equations), design.q ** 2 + design.q * len(ys) + len(ys) + 2)
    return _solved(design, sums.sum(axis=0))[0], {
        value: _solved(design, np.delete(sums, i, axis=0).sum(axis=0))[0] for i, value in enumerate(equations)}


def exposure_equations(rows: DataFrame, entity: list[str], group: str, period: str, y: str, ref_period) -> tuple[list, Callable]:
    """The values of the entity column ``group``, and a function that fits an event study to any exposure of theirs.

    The function takes one exposure per value, in their order. It puts the normal equations
    together from those of the period effects alone: a group's interactions are its
    period effects times its exposure. So the rows are passed over once however many exposures are tried.
    """
    cells = _sorted_cells(rows, entity, period, [], [y], None)
    try:
        plain, tindex = _design(cells, [], [y], None, None)
        periods = len(plain.periods)
        every = Design([], [y], plain.periods, None, False, base_index=-1)  # an effect for each period, none left out
        normal = _normal_partials(every, entity, tindex)
        sums = _group_sums(cells, entity, group, lambda _: normal)
    finally:
        cells.unpersist()
    ref = tindex.get(ref_period)
    design = Design([], [y], plain.periods, ref, True, ref or 0)
    vec = np.array(list(sums.values())).reshape(len(sums), periods ** 2 + periods + 3)
    m, b, rest = vec[:, :periods ** 2], vec[:, periods ** 2:-3], vec[:, -3:].sum(axis=0)
    places = np.concatenate([np.flatnonzero(design.dpos >= 0), periods + np.flatnonzero(design.ipos >= 0)])

    def fit(exposures: np.ndarray) -> FixedEffectsFit:
        z = np.stack([np.ones(len(exposures)), exposures, exposures ** 2])
        one, linear, square = (z @ m).reshape(3, periods, periods)
        whole = np.block([[one, linear], [linear, square]])[np.ix_(places, places)]
        return _solved(design, np.concatenate([whole.ravel(), (z[:2] @ b).ravel()[places], rest]))[0]

    return list(sums), fit
