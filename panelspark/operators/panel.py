"""Panel operators: monthly cells, event windows, pre/post change, rebasing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.functions.columns import month_start, safe_div


def _d(x) -> dt.date:
    return x if isinstance(x, dt.date) else dt.date.fromisoformat(str(x))


def add_years(d, years: int) -> dt.date:
    """Calendar offset in whole years (Feb 29 falls back to Feb 28)."""
    d = _d(d)
    try:
        return d.replace(year=d.year + years)
    except ValueError:
        return d.replace(year=d.year + years, day=28)


def event_window(df: DataFrame, date_col: str, event, years: int = 1) -> DataFrame:
    """Rows with ``event - years <= date < event + years``.

    Bounds are literals on the raw date column, so the filter reaches the scan.
    """
    lo, hi = add_years(event, -years), add_years(event, years)
    return df.filter((F.col(date_col) >= F.lit(lo)) & (F.col(date_col) < F.lit(hi)))


def monthly_panel(df: DataFrame, keys: list[str], date_col: str, value_col: str,
                  out_value: str = "value", count_col: str = "n_days") -> DataFrame:
    """Mean of the non-null values per key and calendar month; observed cells only."""
    return (df.filter(F.col(value_col).isNotNull())
            .groupBy(*keys, month_start(date_col).alias("month"))
            .agg(F.avg(value_col).alias(out_value), F.count(value_col).alias(count_col)))


def month_spine(bounds: DataFrame, keys: list[str], first_col: str = "first_month",
                last_col: str = "last_month") -> DataFrame:
    """Every month from first to last (inclusive) per key, from a bounds table."""
    return bounds.select(*keys, F.explode(F.sequence(F.col(first_col), F.col(last_col),
                                                     F.expr("interval 1 month"))).alias("month"))


def pre_post_change(df: DataFrame, entity: list[str], date_col: str, value_col: str,
                    event, years: int = 1, event_day_is_post: bool = True) -> DataFrame:
    """Mean before and after an event and the percent change, per entity.

    Window ``[event - years, event + years)``. Entities without pre values do not
    appear; those without post values get NULL post mean and change.
    """
    ev = F.lit(_d(event))
    post = (F.col(date_col) >= ev) if event_day_is_post else (F.col(date_col) > ev)
    v = F.col(value_col)
    rows = event_window(df.filter(v.isNotNull()), date_col, event, years)
    out = (rows.groupBy(*entity)
           .agg(F.avg(F.when(~post, v)).alias("pre_avg"),
                F.avg(F.when(post, v)).alias("post_avg"),
                F.count(F.when(~post, v)).alias("_n_pre")))
    return (out.filter(F.col("_n_pre") > 0)
            .select(*entity, "pre_avg", "post_avg",
                    (safe_div(F.col("post_avg") - F.col("pre_avg"), F.col("pre_avg")) * 100)
                    .alias("pct_change")))


def rebase(panel: DataFrame, entity: list[str], month_col: str, value_col: str,
           base_month) -> DataFrame:
    """Adds ``rebased = 100 * value / the entity's base-month value``.

    The base value is taken within each entity's own months, so the panel is read once.
    """
    base = F.max(F.when(F.col(month_col) == F.lit(_d(base_month)), F.col(value_col))).over(Window.partitionBy(*entity))
    return panel.withColumn("rebased", safe_div(F.col(value_col) * 100, base))


def base_to_late_change(panel: DataFrame, entity: list[str], month_col: str, value_col: str,
                        base_month, late_start, late_end) -> DataFrame:
    """Per entity: base-month value, mean over the late range, and percent change."""
    m, v = F.col(month_col), F.col(value_col)
    out = (panel.groupBy(*entity)
           .agg(F.max(F.when(m == F.lit(_d(base_month)), v)).alias("base"),
                F.avg(F.when(m.between(F.lit(_d(late_start)), F.lit(_d(late_end))), v))
                .alias("late")))
    return out.withColumn("change", (safe_div(F.col("late"), F.col("base")) - 1) * 100)


def period_mean(panel: DataFrame, entity: list[str], month_col: str, value_col: str,
                start, end, out_col: str = "mean", count_col: str = "n_months") -> DataFrame:
    """Per entity, plain mean of the values in an inclusive month range."""
    m = F.col(month_col)
    return (panel.filter(m.between(F.lit(_d(start)), F.lit(_d(end))) & F.col(value_col).isNotNull())
            .groupBy(*entity)
            .agg(F.avg(value_col).alias(out_col), F.count(value_col).alias(count_col)))


def latest_value(df: DataFrame, key: list[str], time_col: str, value_col: str) -> DataFrame:
    """Last non-null value of each series, with its time."""
    out = (df.filter(F.col(value_col).isNotNull()).groupBy(*key)
           .agg(F.max(F.struct(F.col(time_col).alias("t"), F.col(value_col).alias("v")))
                .alias("_l")))
    return out.select(*key, F.col("_l.t").alias(time_col), F.col("_l.v").alias(value_col))


def resample_monthly(df: DataFrame, keys: list[str], date_col: str, value_col: str,
                     out_value: str = "value", count_col: str = "n_days") -> DataFrame:
    """Monthly mean per key on a complete month spine.

    Every month from a key's first to its last dated row is present; a month with
    no non-null value has a NULL mean. ``count_col`` counts distinct days with a
    value.
    """
    v = F.col(value_col)
    m = df.withColumn("month", month_start(date_col))
    cells = m.groupBy(*keys, "month").agg(
        F.avg(v).alias(out_value),
        F.count_distinct(F.when(v.isNotNull(), F.col(date_col))).alias(count_col))
    bounds = cells.groupBy(*keys).agg(F.min("month").alias("first_month"),
                                      F.max("month").alias("last_month"))
    return (month_spine(bounds, keys).join(cells, keys + ["month"], "left")
            .select(*keys, "month", out_value,
                    F.coalesce(count_col, F.lit(0)).cast("long").alias(count_col)))


def join_panels(a: DataFrame, b: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join of two panels on their entity and period keys."""
    return a.join(b, keys, "inner")


def period_domain(panel: DataFrame, col: str, exclude=None) -> list:
    """Sorted distinct periods of a panel, without ``exclude``. The list is as long
    as the calendar span, not the data."""
    rows = panel.select(col).distinct()
    if exclude is not None:
        rows = rows.filter(F.col(col) != F.lit(exclude))
    return [r[0] for r in rows.orderBy(col).collect()]
