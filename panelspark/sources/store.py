"""Writing result tables and storing fitted model parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: White space around texts is kept
SPACES = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_table(df: DataFrame, path: str, fmt: str = "csv", mode: str = "overwrite",
                partition_by: list[str] | None = None) -> None:
    """Write a result table.

    CSV output has a header, quotes fields that hold the separator, leaves missing
    values empty and writes empty texts as ""; Parquet is the format between stages.
    """
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if fmt == "csv":
        w.options(header=True, nullValue="", emptyValue='""', escape='"', **SPACES).csv(path)
    else:
        w.format(fmt).save(path)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType,
                   sep: str = ",", line_breaks: bool = False) -> DataFrame:
    """Read delimited text with a header using a declared schema. Empty fields are missing, "" is an empty text.

    With ``line_breaks`` texts may hold line breaks, and each file is read by one task.
    """
    return spark.read.schema(schema).options(header=True, sep=sep, escape='"', mode="PERMISSIVE", multiLine=line_breaks,
                                               nullValue="\0", **SPACES).csv(path)


def save_model(df: DataFrame, path: str) -> None:
    """Store fitted parameters as JSON for later scoring."""
    df.write.mode("overwrite").json(path)


def load_model(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reload stored parameters without refitting."""
    return spark.read.schema(schema).json(path)
