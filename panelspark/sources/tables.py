"""Explicit schemas for the input tables and a reader that applies them.

Reading with a declared schema (never inference) keeps the plan stable and lets
Catalyst push filters and column pruning into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, D, DT, TS = T.StringType(), T.DoubleType(), T.DateType(), T.TimestampType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    # daily posting index per (sector, region), raw and seasonally adjusted
    "posting_index": _schema(("sector_name", S), ("region", S), ("variant", S),
                             ("obs_date", DT), ("value", D), ("published_at", TS)),
    # daily remote-work share (percent) per (sector, region)
    "remote_share": _schema(("sector_name", S), ("region", S), ("obs_date", DT),
                            ("value", D), ("published_at", TS)),
    # monthly posting counts per (sector, area), with missing months
    "posting_counts": _schema(("sector_name", S), ("area", S), ("month", DT), ("n_postings", T.LongType())),
    # statistical series as text
    "series_obs": _schema(("series_id", S), ("freq", S), ("units", S),
                          ("observation_date", DT), ("value", S)),
    # index quotes copied from a web page, all text
    "quotes": _schema(("symbol", S), ("trade_date", S), ("open", S), ("high", S),
                      ("low", S), ("close", S), ("adj_close", S), ("volume", S)),
    # old occupation code -> new occupation code
    "code_crosswalk": _schema(("code_from", S), ("code_to", S)),
    # occupation-level scores from five sources, long form
    "exposure_scores": _schema(("source", S), ("occ_code", S), ("title", S), ("score", D)),
    # employment by occupation and industry, as text
    "employment": _schema(("occ_code", S), ("occ_title", S), ("o_group", S),
                          ("naics", S), ("tot_emp", S)),
    # rules labelling occupation codes with sectors
    "sector_rules": _schema(("pattern", S), ("kind", S), ("sector_name", S)),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stored_conf(table: str, data_dir: str) -> str:
    """Session setting that names the stored form of a table over one folder: current rows of a
    feed, or the exposure index. When set, jobs over that folder read it instead of working it out."""
    return f"panelspark.current.{table}.{data_dir.rstrip('/')}"


PUBLISHED_BEFORE = "@published-before="


def as_of(data_dir: str, moment: dt.datetime) -> str:
    """The folder as it was at a UTC time: jobs over the returned name see only what was delivered before."""
    return f"{data_dir.rstrip('/')}{PUBLISHED_BEFORE}{moment.isoformat()}"


def utc_time(moment: dt.datetime) -> Column:
    """A UTC time as a timestamp, whatever the session time zone."""
    return F.timestamp_micros(F.lit(int(moment.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000)))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from ``data_dir`` with its declared schema.

    Of a folder named by :func:`as_of`, delivery feeds give only the rows published before that time.
    """
    folder, _, moment = data_dir.partition(PUBLISHED_BEFORE)
    table = spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
    if moment and "published_at" in table.columns:
        table = table.where(F.col("published_at") < utc_time(dt.datetime.fromisoformat(moment)))
    return table
