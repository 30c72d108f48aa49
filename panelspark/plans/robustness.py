"""How much the event results can be trusted: other dates, other exposures, and what was known when.

Every job fits many models in the passes over the data that one fit needs.
"""

from __future__ import annotations

import calendar
import datetime as dt
import math
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.functions.columns import iso_week, month_start, nan_to_null, utc_date
from panelspark.operators.absorb import FixedEffectsFit, exposure_equations, fit_each
from panelspark.operators.panel import add_years
from panelspark.plans.dates import PANEL_START, REFERENCE_MONTH
from panelspark.plans.deliveries import POSTING_KEY
from panelspark.plans.exposure import sector_exposure_index
from panelspark.plans.inference import path_mean
from panelspark.plans.models import GROUPED, event_cells
from panelspark.plans.postings import SERIES, postings
from panelspark.session import materialize
from panelspark.sources.releases import published
from panelspark.sources.tables import read_table

PERMUTATIONS = 10_000          # the error of a share of them is below 0.02, four standard errors
FIRST_VINTAGE = dt.date(2023, 1, 1)


def month_ends(first: dt.date, last: dt.date) -> list[dt.date]:
    """Last days of months whose window of a year on either side lies between two days."""
    ends = [dt.date(y, m, calendar.monthrange(y, m)[1]) for y in range(first.year, last.year + 1) for m in range(1, 13)]
    return [e for e in ends if add_years(e, -1) >= first and add_years(e, 1) - dt.timedelta(days=1) <= last]


def event_date_placebo(spark: SparkSession, data_dir: str) -> DataFrame:
    """The level shift at the event beside those at all other month-ends, as if the event had happened then.

    ``rank`` orders the dates by the size of t. The daily rows are reduced once, to weeks
    cut at the days on which some window or post flag changes.
    """
    value = postings(spark, data_dir, "raw").filter(F.col("value").isNotNull())
    # the last day of a month stands alone, and so does 28 February, which is a year from the 29th
    day = F.col("obs_date")
    alone = (day == F.last_day(day)) | ((F.month(day) == 2) & (F.dayofmonth(day) == 28))
    cells = materialize(spark, value.groupBy(*SERIES, month_start("obs_date").alias("month"), F.when(alone, day).alias("alone"), iso_week("obs_date").alias("iso_week"))
                        .agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("value"), F.var_pop("value").alias("spread"),
                             F.min("obs_date").alias("first"), F.max("obs_date").alias("last")), "placebo-cells")
    first, last = cells.agg(F.min("first"), F.max("last")).first()
    events = month_ends(first, last) if first else []
    window = lambda e: F.struct(F.lit(e).alias("event"), F.lit(add_years(e, -1)).alias("start"), F.lit(add_years(e, 1)).alias("end"))
    fits: dict[object, FixedEffectsFit] = {}
    if events:
        inside = F.filter(F.array(*map(window, events)), lambda w: (F.col("first") >= w["start"]) & (F.col("first") < w["end"]))
        rows = (cells.select("*", F.explode(inside).alias("window"))
                .select(F.col("window.event").alias("event"), *SERIES, "iso_week", (F.col("first") > F.col("window.event")).cast("int").alias("post"),
                        "value", *GROUPED))
        fits = fit_each(rows, SERIES, "event", "iso_week", ["post"], ["value"], grouped=GROUPED)
    found = []
    for event in events:
        fit = fits.get(event)
        coef, se = (float(fit.coef[0, 0]), float(fit.se[0, 0])) if fit else (math.nan, math.nan)
        known = math.isfinite(coef)
        found.append((event, fit.n if fit else 0, coef if known else None, se if known and math.isfinite(se) else None,
                      coef / se if known and se > 0 else None))
    sizes = [abs(t) for *_, t in found if t is not None]
    ranked = [(*row, None if row[-1] is None else 1 + sum(s > abs(row[-1]) for s in sizes)) for row in found]
    return spark.createDataFrame(ranked, "event_date date, n long, coef double, se double, t double, rank long")


def _effect(fit: FixedEffectsFit) -> float | None:
    before, after = path_mean(fit, 0, True), path_mean(fit, 0, False)
    return None if before is None or after is None else after - before


def exposure_randomization_test(spark: SparkSession, data_dir: str, n_permutations: int = PERMUTATIONS, seed: int = 1) -> DataFrame:
    """Whether the event-study effect could be chance: the sectors' exposures are handed out among them at random.

    ``p`` is the share of permutations whose effect is at least as large as the true one.
    All orders are tried where there are no more than ``n_permutations``. The tasks refit from the
    sectors' normal equations, so the rows are passed over once.
    """
    cells = event_cells(spark, data_dir)
    exposures = {r["sector_name"]: r["pc1"] for r in cells.groupBy("sector_name").agg(F.first("pc1").alias("pc1")).collect()}
    sectors, fit = exposure_equations(cells, SERIES, "sector_name", "month", "y", REFERENCE_MONTH)
    true = np.array([exposures[s] for s in sectors])
    effect = _effect(fit(true)) if sectors else None
    if effect is None:
        return spark.createDataFrame([(len(sectors), None, None, None)], "n_sectors long, effect double, p double, spread double")
    few = math.factorial(len(sectors)) <= n_permutations if len(sectors) < 20 else False
    n = math.factorial(len(sectors)) if few else n_permutations

    def refit(batches):
        orders = list(permutations(range(len(true)))) if few else None
        for pdf in batches:
            order = lambda i: list(orders[i]) if few else np.random.default_rng([seed, i]).permutation(len(true))
            yield pd.DataFrame({"effect": [_effect(fit(true[order(int(i))])) for i in pdf["id"]]}, dtype=float)

    tasks = min(n, 4 * spark.sparkContext.defaultParallelism)
    large = F.abs("effect") >= abs(effect) * (1 - 1e-9)
    row = (spark.range(0, n, 1, tasks).mapInPandas(refit, "effect double")
           .agg(F.avg(large.cast("double")).alias("p"), F.stddev_pop("effect").alias("spread")).first())
    return spark.createDataFrame([(len(sectors), effect, row["p"], row["spread"])], "n_sectors long, effect double, p double, spread double")


def vintage_cells(deliveries: DataFrame, last: dt.date) -> DataFrame:
    """Monthly means of each series at every vintage, as known then (``then``) and with all deliveries (``today``).

    A vintage is a first of a month and knows what was published before it. A delivery adds its value to its
    cell from its first vintage on, and takes away the one that it replaces: the
    sums are carried from vintage to vintage, and no day is counted anew.
    """
    own = F.greatest(F.add_months(F.trunc(utc_date("published_at"), "month"), 1), F.lit(FIRST_VINTAGE))
    revisions = Window.partitionBy(*POSTING_KEY).orderBy("published_at")
    rows = (deliveries.select(*POSTING_KEY, "published_at", nan_to_null("value").alias("value")).distinct()
            .withColumn("since", own).withColumn("until", F.lead("since").over(revisions)).where(F.col("value").isNotNull()))
    change = lambda vintage, sign: F.struct(vintage.alias("vintage"), (sign * F.col("value")).alias("value"), F.lit(sign).alias("days"))
    changes = (rows.select(*SERIES, month_start("obs_date").alias("month"), F.inline(F.array(change(F.col("since"), 1), change(F.col("until"), -1))))
               .where(F.col("vintage").isNotNull()).groupBy(*SERIES, "month", "vintage").agg(F.sum("value").alias("value"), F.sum("days").alias("days")))
    cell = Window.partitionBy(*SERIES, "month")  # a row a vintage at most
    so_far = cell.orderBy("vintage")
    known = changes.select(
        *SERIES, "month", "vintage", F.lead("vintage").over(so_far).alias("next"), F.sum("value").over(so_far).alias("value"), F.sum("days").over(so_far).alias("days"),
        F.sum("value").over(cell).alias("all_value"), F.sum("days").over(cell).alias("all_days"))
    each = F.explode(F.sequence("vintage", F.coalesce(F.add_months("next", -1), F.lit(last)), F.expr("interval 1 month")))
    return (known.where("days > 0 and all_days > 0")
            .select(*SERIES, "month", (F.col("value") / F.col("days")).alias("then"), (F.col("all_value") / F.col("all_days")).alias("today"), each.alias("vintage")))


@published()
def event_study_by_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the event-study result developed as data arrived, and how much later revisions and late deliveries changed.

    For every first of a month the study is fitted to what was known then, and to today's
    values of the same cells.
    """
    deliveries = read_table(spark, data_dir, "posting_index")
    last = deliveries.agg(F.max(utc_date("published_at"))).first()[0]
    schema = "vintage date, n long, last_month string, post_mean double, post_mean_today double, revision double"
    if last is None:
        return spark.createDataFrame([], schema)
    last = max(FIRST_VINTAGE, (last.replace(day=1) + dt.timedelta(days=32)).replace(day=1))
    index = sector_exposure_index.compute(spark, data_dir).where("pc1 is not null").select("sector_name", "pc1")
    cells = (vintage_cells(deliveries.where((F.col("variant") == "sa") & (F.col("obs_date") >= F.lit(PANEL_START))), last)
             .join(F.broadcast(index), "sector_name").where("then > 0 and today > 0")  # one row per sector
             .withColumns({"then": F.log("then"), "today": F.log("today")}))
    cells = materialize(spark, cells, "vintage-cells")
    latest = {r["vintage"]: r["month"] for r in cells.groupBy("vintage").agg(F.max("month").alias("month")).collect()}
    fits = fit_each(cells, SERIES, "vintage", "month", [], ["then", "today"], exposure="pc1", ref_period=REFERENCE_MONTH, with_se=False)
    out, vintage = [], FIRST_VINTAGE
    while vintage <= last:
        fit = fits.get(vintage)
        then, today = (path_mean(fit, place, False) if fit else None for place in (0, 1))
        out.append((vintage, fit.n if fit else 0, latest[vintage].strftime("%Y-%m") if fit else None, then, today,
                    None if then is None or today is None else then - today))
        vintage = (vintage + dt.timedelta(days=32)).replace(day=1)
    return spark.createDataFrame(out, schema)
