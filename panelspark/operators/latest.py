"""Current-row selection: the latest delivery per key, and upserts.

Both reduce to one hash aggregation keyed by the business key, with
``max_by(payload, order_col)`` and ``max(order_col)`` as the aggregates (fixed-width
buffers, so Spark uses a code-generated hash aggregate rather than sorting).
The result does not depend on row order. Spark also combines rows before the shuffle, which
pays if keys repeat within an input split. In the delivery feeds they rarely do, and the hash
table of a split would only fill memory: their rows are shuffled by key first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order_col: str,
                   payload: list[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order_col``.

    Rows that tie on ``order_col`` must be copies (the delivery feeds promise
    this), so the choice is deterministic; exact repeats count once.
    """
    return df.groupBy(*keys).agg(*[F.max_by(c, order_col).alias(c) for c in payload],
                                 F.max(order_col).alias(order_col))


def upsert_latest(current: DataFrame, incoming: DataFrame, keys: list[str],
                  order_col: str, payload: list[str]) -> DataFrame:
    """Merge deliveries into a current table: later deliveries replace earlier ones.

    Idempotent: merging the same deliveries again gives the same rows.
    """
    cols = keys + payload + [order_col]
    rows = current.select(*cols).unionByName(incoming.select(*cols))
    return latest_per_key(rows.repartition(*keys), keys, order_col, payload)
