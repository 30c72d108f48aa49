"""Jobs see the tables as they are at each call, and each folder by itself."""

import shutil

from pyspark.sql import functions as F

from panelspark.plans.exposure import sector_exposure_index
from panelspark.plans.deliveries import delivery_duplicate_audit
from panelspark.sources.tables import SCHEMAS


def test_index_follows_changed_scores(spark, sf001, tmp_path):
    data = tmp_path / "tables"
    data.mkdir()
    for name in ("code_crosswalk", "exposure_scores", "employment", "sector_rules"):
        shutil.copyfile(f"{sf001}/{name}.parquet", data / f"{name}.parquet")
    read = lambda: {r["sector_name"]: r["observed_usage"] for r in sector_exposure_index(spark, str(data)).collect()}
    before = read()
    doubled = spark.read.parquet(f"{sf001}/exposure_scores.parquet").withColumn("score", F.col("score") * 2)
    doubled.write.mode("overwrite").parquet(str(tmp_path / "doubled"))
    spark.read.parquet(str(tmp_path / "doubled")).toPandas().to_parquet(data / "exposure_scores.parquet")
    spark.catalog.refreshByPath(str(data / "exposure_scores.parquet"))
    after = read()
    assert all(abs(after[k] - 2 * v) < 1e-9 for k, v in before.items() if v is not None)


def test_duplicate_audit_of_empty_feeds(spark, tmp_path):
    for name in ("posting_index", "remote_share"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert sorted(map(tuple, delivery_duplicate_audit(spark, str(tmp_path)).collect())) == [
        ("posting_index", 0, 0, 0), ("remote_share", 0, 0, 0)]
