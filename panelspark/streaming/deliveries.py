"""Incremental ingest of the delivery feeds with Structured Streaming.

Deliveries are read as a file stream (new Parquet files in a folder, oldest
first). A run takes the files that wait in a few micro-batches, however many they
are, so that catching up takes time in proportion to the deliveries. Each
micro-batch is reduced to the latest delivery per key and appended,
with its batch id, to a changelog partitioned by month. The current table is the
latest entry per key over the changelog, so:

* a later delivery (a revision or a late row of any age) replaces an earlier one;
* exact repeats and a replayed batch after a failure change nothing, because
  merging is a maximum over (published_at, value);
* the stream's checkpoint records which files were consumed, so a stopped job
  resumes where it left off without loss or double counting.

The monthly table is kept the same way: after each batch, only the
(series, variant, month) cells that the batch touched are recomputed from the
current day rows of those months (partition pruning on month) and appended to
a monthly changelog; a month whose values all became NULL gets a tombstone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelspark.functions.columns import month_start, nan_to_null, utc_date
from panelspark.operators.latest import latest_per_key
from panelspark.operators.panel import monthly_panel
from panelspark.plans.deliveries import CURRENT_SHARES_SQL, POSTING_KEY, SHARE_KEY
from panelspark.plans.postings import MONTHLY_PANEL_SQL
from panelspark.session import fresh_dir, path_exists
from panelspark.sources.releases import publish, read_version
from panelspark.sources.tables import SCHEMAS, as_of, read_table, table_path, utc_time

MONTH_KEY = ["sector_name", "region", "variant", "month"]
#: Micro-batches in which a run takes the files that wait, at most
BATCHES = 4
MONTH_CELLS = "sector_name string, region string, variant string, month date, value double, n_days long"


def _stream(spark: SparkSession, source_dir: str, table: str, files_per_batch: int | None,
            glob: str | None) -> DataFrame:
    if files_per_batch is None:
        where = spark._jvm.org.apache.hadoop.fs.Path(source_dir)
        files = where.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(where).getFileCount()
        files_per_batch = max(1, -(-files // BATCHES))
    r = spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", files_per_batch)
    if glob:
        r = r.option("pathGlobFilter", glob)
    return r.parquet(source_dir)


def _table_stream(spark: SparkSession, data_dir: str, table: str) -> tuple[str, str | None]:
    """Where a table's deliveries arrive, and the file name to watch for if the table is one file."""
    path = table_path(data_dir, table)
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    single = where.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(where).isFile()
    return (data_dir, f"{table}.parquet") if single else (path, None)


def read_current(spark: SparkSession, changelog: str, keys: list[str]) -> DataFrame:
    """Current rows from a day changelog: the latest (published_at, value) per key. A
    changelog without a batch yet is empty."""
    if not path_exists(spark, changelog):
        kinds = {f.name: f.dataType for f in SCHEMAS["posting_index"]}
        empty = T.StructType([T.StructField(c, kinds[c]) for c in [*keys, "value", "published_at"]])
        return spark.createDataFrame([], empty)
    # each batch holds a key once, so combining before the shuffle would only fill memory
    return latest_per_key(spark.read.parquet(changelog).repartition(*keys), keys, "published_at", ["value"])


def compact_changelog(spark: SparkSession, changelog: str, keys: list[str], out_path: str,
                      batch_id: int) -> DataFrame:
    """Write the current rows of a day changelog as a new changelog holding one entry
    per key (partitioned by month), so reads stop scanning superseded entries.
    Later batches append to ``out_path``; the old folder is left in place."""
    cur = read_current(spark, changelog, keys)
    out = cur.withColumn("month", month_start("obs_date")).withColumn("batch_id", F.lit(batch_id))
    out.write.mode("overwrite").partitionBy("month").parquet(out_path)
    return spark.read.parquet(out_path)


def read_monthly(spark: SparkSession, changelog: str) -> DataFrame:
    """Current monthly table from a monthly changelog (latest batch per cell)."""
    if not path_exists(spark, changelog):
        return spark.createDataFrame([], MONTH_CELLS)
    log = spark.read.parquet(changelog)
    cur = log.groupBy(*MONTH_KEY).agg(F.max_by("value", "batch_id").alias("value"),
                                      F.max_by("n_days", "batch_id").alias("n_days"))
    return cur.filter(F.col("n_days") > 0)


def _append_days(batch: DataFrame, keys: list[str], batch_id: int, path: str) -> None:
    """Append the latest delivery per key of a batch. Rows are dealt out by month, so that each
    task writes files for few months and their number grows with the rows."""
    rows = batch.select(*keys, nan_to_null("value").alias("value"), "published_at", month_start("obs_date").alias("month"))
    latest = latest_per_key(rows.repartitionByRange("month", *keys), ["month", *keys], "published_at", ["value"])
    latest.withColumn("batch_id", F.lit(batch_id)).write.mode("append").partitionBy("month").parquet(path)


def _refresh_months(spark: SparkSession, touched: DataFrame, day_log: str, month_log: str,
                    batch_id, before=None) -> None:
    """Recompute the touched (series, variant, month) cells, from the deliveries before a
    time if one is given, and append them.

    Joining, choosing the latest deliveries and averaging all go by cell, so the log is shuffled once.
    """
    touched = touched.persist()
    try:
        months = [r[0] for r in touched.select("month").distinct().collect()]  # these prune the log's partitions
        log = spark.read.parquet(day_log).filter(F.col("month").isin(months))
        if before is not None:
            log = log.filter(F.col("published_at") < before)
        days = latest_per_key(log.join(touched, MONTH_KEY, "left_semi"), [*MONTH_KEY, "obs_date"], "published_at", ["value"])
        cells = days.groupBy(*MONTH_KEY).agg(F.avg("value").alias("value"), F.count("value").alias("n_days"))
        cells.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(month_log)
    finally:
        touched.unpersist()


def run_posting_stream(spark: SparkSession, source_dir: str, state_dir: str,
                       files_per_batch: int | None = None, glob: str | None = None,
                       monthly: bool = True) -> dict:
    """Consume posting deliveries from ``source_dir`` into changelogs under ``state_dir``.

    Runs until the files available now are consumed, in at most ``BATCHES`` micro-batches unless
    ``files_per_batch`` is given; call again with the same ``state_dir`` to resume from the checkpoint.
    """
    paths = {"checkpoint": f"{state_dir}/checkpoint", "days": f"{state_dir}/days",
             "months": f"{state_dir}/months"}

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        _append_days(batch, POSTING_KEY, batch_id, paths["days"])
        if monthly:
            touched = batch.select("sector_name", "region", "variant",
                                   month_start("obs_date").alias("month")).distinct()
            _refresh_months(spark, touched, paths["days"], paths["months"], batch_id)

    q = (_stream(spark, source_dir, "posting_index", files_per_batch, glob).writeStream
         .foreachBatch(handle).option("checkpointLocation", paths["checkpoint"]).start())
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    return paths


def run_share_stream(spark: SparkSession, source_dir: str, state_dir: str,
                     files_per_batch: int | None = None, glob: str | None = None) -> dict:
    """Consume remote-share deliveries into a day changelog under ``state_dir``."""
    paths = {"checkpoint": f"{state_dir}/checkpoint", "days": f"{state_dir}/days"}

    def handle(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            _append_days(batch, SHARE_KEY, batch_id, paths["days"])

    q = (_stream(spark, source_dir, "remote_share", files_per_batch, glob).writeStream
         .foreachBatch(handle).option("checkpointLocation", paths["checkpoint"]).start())
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    return paths


def posting_stream_current(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Current posting value per series, variant and day, maintained from the
    delivery stream of the ``posting_index`` table in ``data_dir``."""
    state_dir = state_dir or fresh_dir(spark, "posting_stream")
    source, glob = _table_stream(spark, data_dir, "posting_index")
    paths = run_posting_stream(spark, source, state_dir, glob=glob, monthly=False)
    return read_current(spark, paths["days"], POSTING_KEY).select(*POSTING_KEY, "value", "published_at")


def _log_versions(spark: SparkSession, landing: str, state_dir: str, run: int) -> None:
    """Consume the files that the checkpoint does not know yet, and log their deliveries with the number of the run.

    Copies are logged as they come; :func:`_logged_rows` counts them once."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*POSTING_KEY, "published_at", nan_to_null("value").alias("value"), F.lit(run).alias("run"))
        rows.write.mode("append").parquet(f"{state_dir}/versions")

    query = (_stream(spark, landing, "posting_index", 8, None).writeStream.foreachBatch(handle)
             .option("checkpointLocation", f"{state_dir}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()


def _logged_rows(log: DataFrame) -> DataFrame:
    """The current row of each key in a log of deliveries. One shuffle by key serves both steps: the copies of a
    delivery become one version, and the versions of a key one row."""
    versions = log.repartition(*POSTING_KEY).groupBy(*POSTING_KEY, "published_at").agg(F.max("value").alias("value"), F.min("run").alias("run"))
    return versions.groupBy(*POSTING_KEY).agg(
        F.max_by("value", "published_at").alias("value"), F.max("published_at").alias("published_at"),
        F.count(F.lit(1)).alias("n_versions"), (F.min("run") == 1).alias("in_first_run"))


def posting_stream_restart(spark: SparkSession, data_dir: str, stop: dt.datetime = dt.datetime(2024, 1, 1),
                           state_dir: str | None = None) -> DataFrame:
    """Current posting rows after the stream was stopped at a UTC time and restarted.

    The deliveries published before ``stop`` arrive first and are consumed by one run; a second
    run resumes from its checkpoint with the others. Each run ends with a new version of the
    current table. ``n_versions`` counts the deliveries of a row over both runs, and ``in_first_run``
    says whether the row was there at the stop. Batches that are consumed twice change nothing.
    """
    state_dir = state_dir or fresh_dir(spark, "posting_restart")
    landing, current = f"{state_dir}/landing", f"{state_dir}/current"
    early = read_table(spark, as_of(data_dir, stop), "posting_index")
    late = read_table(spark, data_dir, "posting_index").where(F.col("published_at") >= utc_time(stop))
    for run, deliveries in enumerate((early, late), 1):
        deliveries.repartitionByRange("published_at").write.mode("append").parquet(landing)
        _log_versions(spark, landing, state_dir, run)
        rows = _logged_rows(spark.read.parquet(f"{state_dir}/versions"))
        version = publish(spark, current, {"current_postings": rows})
    return read_version(spark, current, "current_postings", version)


def posting_stream_monthly(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Monthly posting means per series and variant, kept up to date by the stream."""
    state_dir = state_dir or fresh_dir(spark, "posting_stream")
    source, glob = _table_stream(spark, data_dir, "posting_index")
    paths = run_posting_stream(spark, source, state_dir, glob=glob, monthly=True)
    return read_monthly(spark, paths["months"])


def remote_share_stream_current(spark: SparkSession, data_dir: str,
                                state_dir: str | None = None) -> DataFrame:
    """Current remote share per series and day, maintained from the delivery stream."""
    state_dir = state_dir or fresh_dir(spark, "share_stream")
    source, glob = _table_stream(spark, data_dir, "remote_share")
    paths = run_share_stream(spark, source, state_dir, glob=glob)
    return read_current(spark, paths["days"], SHARE_KEY).select(*SHARE_KEY, "value", "published_at")


def _day_bounds(day: dt.date) -> tuple:
    start = int(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    return F.timestamp_micros(F.lit(start)), F.timestamp_micros(F.lit(start + 86_400_000_000))


def _store_paths(store_dir: str) -> dict:
    return {"days": f"{store_dir}/days", "months": f"{store_dir}/months"}


def _write_marker(spark: SparkSession, store_dir: str, day: dt.date) -> None:
    """Note that the store holds everything delivered up to the end of a day."""
    spark.createDataFrame([(day,)], "last_day date").coalesce(1).write.mode("append").parquet(f"{store_dir}/last_day")


def last_stored_day(spark: SparkSession, store_dir: str) -> dt.date | None:
    """The last day that was merged into the store; reruns of earlier days don't move it back."""
    if not path_exists(spark, f"{store_dir}/last_day"):
        return None
    return spark.read.parquet(f"{store_dir}/last_day").agg(F.max("last_day")).first()[0]


def load_store(spark: SparkSession, deliveries: DataFrame, day: dt.date, store_dir: str) -> None:
    """Bulk-load everything delivered before UTC day ``day`` into a new store: the
    day changelog (partitioned by month) and the monthly table built from it."""
    lo, _ = _day_bounds(day)
    paths = _store_paths(store_dir)
    bid = day.toordinal() - 1
    _append_days(deliveries.filter(F.col("published_at") < lo), POSTING_KEY, bid, paths["days"])
    cur = read_current(spark, paths["days"], POSTING_KEY)
    cells = monthly_panel(cur, ["sector_name", "region", "variant"], "obs_date", "value")
    cells.withColumn("batch_id", F.lit(bid)).write.mode("append").parquet(paths["months"])
    _write_marker(spark, store_dir, day - dt.timedelta(days=1))


def _merge_day(spark: SparkSession, deliveries: DataFrame, day: dt.date, store_dir: str) -> None:
    """Upsert one day's deliveries and recompute the cells that they touch, as of the end of that day."""
    lo, hi = _day_bounds(day)
    paths = _store_paths(store_dir)
    todays = deliveries.filter((F.col("published_at") >= lo) & (F.col("published_at") < hi))
    touched = todays.select("sector_name", "region", "variant",
                            month_start("obs_date").alias("month")).distinct()
    if not touched.isEmpty():
        _append_days(todays, POSTING_KEY, day.toordinal(), paths["days"])
        _refresh_months(spark, touched, paths["days"], paths["months"], day.toordinal(), hi)
    _write_marker(spark, store_dir, day)


def _earlier_result(deliveries: DataFrame, day: dt.date) -> DataFrame:
    """The cells that one day's deliveries touch, as of the end of that day."""
    lo, hi = _day_bounds(day)
    known = deliveries.filter(F.col("published_at") < hi).withColumn("value", nan_to_null("value"))
    touched = (known.filter(F.col("published_at") >= lo)
               .select("sector_name", "region", "variant", month_start("obs_date").alias("month")).distinct())
    cells = monthly_panel(latest_per_key(known.repartition(*POSTING_KEY), POSTING_KEY, "published_at", ["value"]),
                          ["sector_name", "region", "variant"], "obs_date", "value")
    return cells.join(touched, MONTH_KEY, "left_semi").select(*MONTH_KEY, "value", "n_days")


def apply_daily_refresh(spark: SparkSession, deliveries: DataFrame, day: dt.date,
                        store_dir: str) -> DataFrame:
    """Merge one UTC delivery day into the store and return the months it changed.

    Only the day's deliveries are read (the delivery-time filter reaches the scan);
    they are upserted into the day changelog, and only the (series, variant, month)
    cells they touch are recomputed, reading just those month partitions. Days between
    the last stored one and this one are merged first, in order. A day that the store
    already holds is computed again from the deliveries up to its end, and the store
    stays as it is. Returns the refreshed cells that still hold a value.
    """
    last = last_stored_day(spark, store_dir)
    if last is not None and day <= last:
        return _earlier_result(deliveries, day)
    if last is not None and last < day - dt.timedelta(days=1):
        skipped = deliveries.filter((F.col("published_at") >= _day_bounds(last)[1]) & (F.col("published_at") < _day_bounds(day)[0]))
        for r in skipped.select(utc_date("published_at").alias("day")).distinct().orderBy("day").collect():
            _merge_day(spark, deliveries, r["day"], store_dir)
    _merge_day(spark, deliveries, day, store_dir)
    months = _store_paths(store_dir)["months"]
    if not path_exists(spark, months):
        return spark.createDataFrame([], MONTH_CELLS)
    fresh = spark.read.parquet(months).filter(F.col("batch_id") == day.toordinal())
    return (fresh.filter(F.col("n_days") > 0).dropDuplicates(MONTH_KEY)
            .select(*MONTH_KEY, "value", "n_days"))


def read_refreshed_months(spark: SparkSession, store_dir: str) -> DataFrame:
    """The stored monthly table: the latest refresh of every cell, empty cells dropped."""
    return read_monthly(spark, _store_paths(store_dir)["months"])


def last_delivery_day(deliveries: DataFrame) -> dt.date:
    return deliveries.agg(F.max(utc_date("published_at"))).collect()[0][0]


def posting_daily_refresh(spark: SparkSession, data_dir: str, day: dt.date | None = None,
                          store_dir: str | None = None) -> DataFrame:
    """Monthly cells changed by one UTC day's deliveries (the latest day by default),
    computed over everything delivered up to the end of that day.

    With ``store_dir`` the day is merged into that maintained store; without one, a
    new store is first loaded with everything delivered before the day.
    """
    deliveries = read_table(spark, data_dir, "posting_index")
    day = day or last_delivery_day(deliveries)
    if store_dir is None:
        store_dir = fresh_dir(spark, "posting_refresh")
        load_store(spark, deliveries, day, store_dir)
    return apply_daily_refresh(spark, deliveries, day, store_dir)


SHARE_STREAM_CURRENT_SQL = f"""
SELECT sector_name, region, obs_date, value, published_at FROM ({CURRENT_SHARES_SQL})
"""

LAST_DAY_REFRESH_SQL = f"""
WITH d AS (SELECT max(CAST(timezone('UTC', published_at) AS DATE)) AS day FROM posting_index),
t AS (SELECT DISTINCT sector_name, region, variant, date_trunc('month', obs_date)::DATE AS month
      FROM posting_index, d WHERE CAST(timezone('UTC', published_at) AS DATE) = d.day),
m AS ({MONTHLY_PANEL_SQL})
SELECT m.* FROM m JOIN t USING (sector_name, region, variant, month)
"""
