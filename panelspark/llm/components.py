"""Connected components of links between documents, by labels that spread and jump."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (smallest id reachable) of every id in the columns ``a`` and ``b``.

    Every round gives each id the smallest label among its neighbours and then the label
    of its label, so the rounds grow with the logarithm of the longest path in most
    graphs. A round's labels are written to shared storage; nothing but the count of
    changes reaches the driver.
    """
    spark = links.sparkSession
    both = links.select("a", "b").union(links.select("b", "a")).distinct()
    edges = materialize(spark, both, "links")
    labels = materialize(spark, edges.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("component")), "labels")
    while True:
        offers = edges.join(labels, edges["b"] == labels["id"]).groupBy(F.col("a").alias("id")).agg(F.min("component").alias("offer"))
        spread = labels.join(offers, "id").select("id", F.col("component").alias("old"), F.least("component", "offer").alias("next"))
        ahead = labels.select(F.col("id").alias("next"), F.col("component").alias("beyond"))
        moved = materialize(spark, spread.join(ahead, "next").select("id", "old", F.least("next", "beyond").alias("component")), "labels")
        labels = moved.drop("old")
        if moved.where("component < old").isEmpty():
            return labels
