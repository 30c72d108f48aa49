"""Posting series compared with others: a matched control for each exposed one, and an index from area counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.operators.panel import month_spine
from panelspark.operators.stats import attach_scalars
from panelspark.plans.dates import PANEL_START, REFERENCE_MONTH
from panelspark.plans.exposure import EXPOSURE_INDEX_SQL, exposure_median_split
from panelspark.plans.postings import REBASED_INDEX_SQL, SERIES, posting_rebased_index
from panelspark.session import materialize
from panelspark.sources.releases import published
from panelspark.sources.tables import read_table

LEAST_MONTHS = 12  # months that a series and its control share before the event
TIE = 1e-9         # relative difference up to which distances are equal


def matched_sector_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each highly exposed posting series beside the less exposed one of its region that moved most like it before the event.

    ``distance`` is the root mean squared difference of the two rebased series up to the month
    before the reference month, ``gap`` their mean difference after it, and ``mean_gap`` the mean
    of all gaps. Series without a control have NULLs.
    """
    halves = exposure_median_split(spark, data_dir).where("pc1 is not null").select("sector_name", "half")
    # one row per sector; sectors come from the rule table, which does not grow with the panel
    rows = posting_rebased_index(spark, data_dir).join(F.broadcast(halves), "sector_name")
    exposed = rows.where("half = 'high'")
    others = rows.where("half = 'low' and rebased is not null").select(F.col("sector_name").alias("control"), "region", "month", F.col("rebased").alias("other"))
    before = (F.col("month") >= F.lit(PANEL_START)) & (F.col("month") < F.lit(REFERENCE_MONTH))
    after = F.col("month") > F.lit(REFERENCE_MONTH)
    off = F.col("rebased") - F.col("other")
    pairs = (exposed.where("rebased is not null").join(others, ["region", "month"])  # a region has a series a sector at most
             .groupBy(*SERIES, "control").agg(F.count(F.when(before, 1)).alias("n_months"), F.sqrt(F.avg(F.when(before, off * off))).alias("distance"),
                                              F.avg(F.when(after, off)).alias("gap")).where(F.col("n_months") >= LEAST_MONTHS))
    nearest = F.min("distance").over(Window.partitionBy(*SERIES))
    best = (pairs.withColumn("nearest", nearest).where(F.col("distance") <= F.col("nearest") * (1 + TIE))
            .groupBy(*SERIES).agg(F.min_by(F.struct("control", "n_months", "distance", "gap"), "control").alias("best")).select(*SERIES, "best.*"))
    found = materialize(spark, exposed.select(*SERIES).distinct().join(best, SERIES, "left"), "matched-gaps")
    return attach_scalars(found, found.agg(F.avg("gap").alias("mean_gap")))


MATCHED_GAP_SQL = f"""
WITH e AS (SELECT sector_name, pc1 FROM ({EXPOSURE_INDEX_SQL}) WHERE pc1 IS NOT NULL),
h AS (SELECT sector_name, pc1 >= (SELECT median(pc1) FROM e) AS high FROM e),
r AS (SELECT * FROM ({REBASED_INDEX_SQL}) JOIN h USING (sector_name)),
p AS (SELECT a.sector_name, a.region, b.sector_name AS control,
             count(*) FILTER (WHERE a.month BETWEEN DATE '2021-01-01' AND DATE '2022-10-01') AS n_months,
             sqrt(avg((a.rebased - b.rebased) ** 2) FILTER (WHERE a.month BETWEEN DATE '2021-01-01' AND DATE '2022-10-01')) AS distance,
             avg(a.rebased - b.rebased) FILTER (WHERE a.month > DATE '2022-11-01') AS gap
      FROM r a JOIN r b ON a.high AND NOT b.high AND a.region = b.region AND a.month = b.month
      WHERE a.rebased IS NOT NULL AND b.rebased IS NOT NULL GROUP BY ALL HAVING n_months >= 12),
m AS (SELECT *, min(distance) OVER (PARTITION BY sector_name, region) AS nearest FROM p),
b AS (SELECT *, row_number() OVER (PARTITION BY sector_name, region ORDER BY control) AS rn FROM m WHERE distance <= nearest * (1 + 1e-9))
SELECT s.sector_name, s.region, b.control, b.n_months, b.distance, b.gap, avg(b.gap) OVER () AS mean_gap
FROM (SELECT DISTINCT sector_name, region FROM r WHERE high) s
LEFT JOIN (SELECT * FROM b WHERE rn = 1) b USING (sector_name, region)
"""


@published()
def posting_count_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly index of new postings per sector from the incomplete area counts, beside the delivered posting index.

    Each month is linked to the one before by the areas that have a count in both, so areas
    that start, end or pause don't move the index. It is 100 in the reference month, and NULL
    beyond a month without a link.
    """
    counts = read_table(spark, data_dir, "posting_counts").where("n_postings is not null").distinct()
    own = Window.partitionBy("sector_name", "area").orderBy("month")
    last = F.when(F.lag("month").over(own) == F.add_months("month", -1), F.lag("n_postings").over(own))
    months = (counts.withColumn("last", last).groupBy("sector_name", "month")
              .agg(F.count("last").alias("n_areas"), F.sum(F.when(F.col("last").isNotNull(), F.col("n_postings"))).alias("now"), F.sum("last").alias("before")))
    bounds = months.groupBy("sector_name").agg(F.min("month").alias("first_month"), F.max("month").alias("last_month"))
    link = F.when((F.col("now") > 0) & (F.col("before") > 0), F.log(F.col("now") / F.col("before")))
    full = month_spine(bounds, ["sector_name"]).join(months.withColumn("counted", F.lit(True)), ["sector_name", "month"], "left").withColumn("link", link)
    sector = Window.partitionBy("sector_name")  # a row a month
    so_far = sector.orderBy("month")
    full = full.withColumns({"level": F.sum(F.coalesce("link", F.lit(0.0))).over(so_far), "broken": F.count(F.when(F.col("link").isNull(), 1)).over(so_far)})
    at_base = lambda c: F.max(F.when((F.col("month") == F.lit(REFERENCE_MONTH)) & F.col("counted"), F.col(c))).over(sector)
    idx = F.when(F.col("broken") == at_base("broken"), 100 * F.exp(F.col("level") - at_base("level")))
    delivered = posting_rebased_index(spark, data_dir).groupBy("sector_name", "month").agg(F.avg("rebased").alias("delivered"))
    return (full.withColumn("idx", idx).join(delivered, ["sector_name", "month"], "left")
            .select("sector_name", "month", F.coalesce("n_areas", F.lit(0)).cast("long").alias("n_areas"), "idx", "delivered",
                    (F.col("idx") - F.col("delivered")).alias("gap")))


COUNT_INDEX_SQL = f"""
WITH RECURSIVE c AS (SELECT DISTINCT * FROM posting_counts WHERE n_postings IS NOT NULL),
l AS (SELECT a.sector_name, a.month, count(*) AS n_areas, sum(a.n_postings) AS now, sum(b.n_postings) AS before
      FROM c a JOIN c b ON a.sector_name = b.sector_name AND a.area = b.area AND b.month = a.month - INTERVAL 1 MONTH GROUP BY ALL),
g AS (SELECT sector_name, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM c GROUP BY sector_name),
s AS (SELECT g.*, coalesce(l.n_areas, 0) AS n_areas, CASE WHEN now > 0 AND before > 0 THEN now / before END AS link
      FROM g LEFT JOIN l USING (sector_name, month)),
up AS (SELECT DISTINCT sector_name, month, 100.0::DOUBLE AS idx FROM c WHERE month = DATE '2022-11-01'
       UNION ALL
       SELECT s.sector_name, s.month, up.idx * s.link FROM up JOIN s ON s.sector_name = up.sector_name AND s.month = up.month + INTERVAL 1 MONTH),
down AS (SELECT DISTINCT sector_name, month, 100.0::DOUBLE AS idx FROM c WHERE month = DATE '2022-11-01'
         UNION ALL
         SELECT s.sector_name, (s.month - INTERVAL 1 MONTH)::DATE, down.idx / s.link
         FROM down JOIN s ON s.sector_name = down.sector_name AND s.month = down.month
         WHERE EXISTS (SELECT 1 FROM g WHERE g.sector_name = s.sector_name AND g.month = s.month - INTERVAL 1 MONTH)),
i AS (SELECT * FROM up UNION SELECT * FROM down),
d AS (SELECT sector_name, month, avg(rebased) AS delivered FROM ({REBASED_INDEX_SQL}) GROUP BY ALL)
SELECT s.sector_name, s.month, s.n_areas, i.idx, d.delivered, i.idx - d.delivered AS gap
FROM s LEFT JOIN i USING (sector_name, month) LEFT JOIN d USING (sector_name, month)
"""
