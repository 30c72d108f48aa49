"""panelspark: panel and time-series analytics for job-market data on Spark.

The package turns raw deliveries (a daily posting index, remote-work shares,
statistical series, index quotes and occupation tables) into clean current
tables, monthly panels, sector exposure scores and fixed-effects models.
Every job is a ``DataFrame -> DataFrame`` plan that Spark partitions and
shuffles; only coefficient-sized systems ever reach the Spark driver.

Layout:
    sources/    explicit-schema readers, text parsing, table and model stores
    functions/  column expressions and small numeric helpers
    operators/  reusable DataFrame operators (dedup, panels, statistics, models)
    plans/      the named jobs, each a function of (spark, data_dir)
    streaming/  incremental ingest from delivery streams
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value, so Python workers (pandas UDFs,
    mapInPandas) run them without having the package installed."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
