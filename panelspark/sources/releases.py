"""Result tables in whole versions that readers can rely on.

A run first writes its tables, each to a new folder under ``<root>/tables``, and then a
manifest to ``<root>/versions/<number>``. Spark marks a finished folder with ``_SUCCESS``
last of all, and readers go by manifests that have it: a version appears at once with all
its tables, a failed run leaves the versions before it as they are, and old versions stay
readable. This needs no rename, so it also holds on object stores.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

from panelspark.session import state_root
from panelspark.sources.store import read_delimited, write_table

MANIFEST = "name string, path string, format string, schema string"


def _numbers(spark: SparkSession, pattern: str) -> list[int]:
    """The version numbers in the paths that fit a pattern."""
    where = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = where.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(where)
    return sorted({int(re.search(r"/versions/(\d+)", f.getPath().toString())[1]) for f in found or []})


def versions(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the complete versions, oldest first."""
    return _numbers(spark, f"{root}/versions/*/_SUCCESS")


def publish(spark: SparkSession, root: str, tables: dict[str, DataFrame], fmt: str | dict[str, str] = "parquet") -> int:
    """Write tables as one new version and return its number.

    ``fmt`` is 'parquet' or 'csv', for all tables or by name. Of two runs that publish at the same time one may
    fail, as both want the next number; it can be repeated.
    """
    run, rows = uuid.uuid4().hex, []
    for name, table in tables.items():
        kind = fmt if isinstance(fmt, str) else fmt.get(name, "parquet")
        write_table(table, f"{root}/tables/{run}/{name}", kind, mode="error")
        rows.append((name, f"tables/{run}/{name}", kind, table.schema.json()))
    number = max(_numbers(spark, f"{root}/versions/*"), default=0) + 1  # a failed run's number is not used again
    spark.createDataFrame(rows, MANIFEST).coalesce(1).write.mode("error").json(f"{root}/versions/{number:08d}")
    return number


def read_version(spark: SparkSession, root: str, name: str, version: int | None = None) -> DataFrame:
    """A table as one version has it, the latest by default."""
    if version is None:
        version = versions(spark, root)[-1]
    entry = spark.read.schema(MANIFEST).json(f"{root}/versions/{version:08d}").where(f"name = '{name}'").first()
    if entry is None:
        raise ValueError(f"version {version} has no table {name!r}")
    path, schema = f"{root}/{entry['path']}", T.StructType.fromJson(json.loads(entry["schema"]))
    return read_delimited(spark, path, schema, line_breaks=True) if entry["format"] == "csv" else spark.read.schema(schema).parquet(path)


def results_root(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where the versions of a job's result over one data folder lie, in the shared state folder."""
    return f"{state_root(spark)}/results/{re.sub(r'[^A-Za-z0-9.]+', '-', data_dir).strip('-')}/{name}"


def published(fmt: str = "parquet", order: Callable[[], list[Column]] | None = None) -> Callable:
    """Decorator of a job: its result becomes a new version, and the job returns it as read from there.

    ``order`` gives the columns that the result is sorted by. The undecorated job, which
    stores nothing, is the attribute ``compute``.
    """
    def decorate(job):
        @wraps(job)
        def run(spark: SparkSession, data_dir: str, *args, **options) -> DataFrame:
            ordered = lambda table: table.orderBy(*order()) if order else table
            root = results_root(spark, data_dir, job.__name__)
            version = publish(spark, root, {job.__name__: ordered(job(spark, data_dir, *args, **options))}, fmt)
            return ordered(read_version(spark, root, job.__name__, version))

        run.compute = job
        return run

    return decorate
