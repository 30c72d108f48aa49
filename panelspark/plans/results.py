"""The study's results as one release: all tables from one state of the data, in versions that
can be compared with each other."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.plans import cohorts, exposure, models, occupations, postings, series
from panelspark.session import fresh_dir
from panelspark.sources.releases import publish, read_version, results_root
from panelspark.sources.tables import as_of, stored_conf

#: The tables of a version, with the job that makes each and its key
TABLES = {
    "series_alignment": (series.series_alignment, ["month", "name"]),
    "sector_code_mapping": (occupations.sector_code_mapping, ["occ_code"]),
    "sector_exposure_index": (exposure.sector_exposure_index, ["sector_name"]),
    "posting_monthly_panel": (postings.posting_monthly_panel, ["sector_name", "region", "variant", "month"]),
    "remote_share_monthly_panel": (postings.remote_share_monthly_panel, ["sector_name", "region", "month"]),
    "posting_pre_post_change": (postings.posting_pre_post_change, ["sector_name", "region"]),
    "sector_pre_post_change": (postings.sector_pre_post_change, ["sector_name"]),
    "exposure_event_study": (models.exposure_event_study, ["month"]),
    "remote_triple_difference": (models.remote_triple_difference, ["month"]),
}
CLOSE = 1e-9  # relative difference up to which two numbers count as equal


@contextmanager
def one_state(spark: SparkSession, data_dir: str) -> Iterator[None]:
    """Jobs over the folder read the current rows of both feeds and the exposure index as they are now, worked out once."""
    names = [stored_conf(t, data_dir) for t in ("posting_index", "remote_share", "sector_exposure_index")]
    before = [spark.conf.get(name, None) for name in names]
    folder = fresh_dir(spark, "current-rows")
    exposure.sector_exposure_index.compute(spark, data_dir).write.parquet(f"{folder}/sector_exposure_index")
    postings.store_current(spark, data_dir, f"{folder}/posting_index", f"{folder}/remote_share")
    spark.conf.set(names[-1], f"{folder}/sector_exposure_index")
    try:
        yield
    finally:
        for name, value in zip(names, before):
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def results_release(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The study's 13 headline figures, and a version of the tables behind them under ``root``.

    Figures whose source gives none are NULL.
    """
    root = root or results_root(spark, data_dir, "release")
    with one_state(spark, data_dir):
        event = models.event_fit(spark, data_dir)
        version = publish(spark, root, {
            "sector_exposure_index": exposure.sector_exposure_index.compute(spark, data_dir),
            "posting_pre_post_change": postings.posting_pre_post_change.compute(spark, data_dir),
            "series_alignment": series.series_alignment.compute(spark, data_dir),
            "pre_cutoff_ols": series.fit_pairs(spark, data_dir),
            "posting_twfe": models.posting_twfe.compute(spark, data_dir),
            "exposure_event_study": models.event_path(spark, event),
            "remote_triple_difference": models.remote_triple_difference(spark, data_dir),
        }, {"posting_pre_post_change": "csv", "series_alignment": "csv"})
        table = lambda name: read_version(spark, root, name, version)
        first = lambda rows, column: (rows.select(F.col(column).cast("double")).first() or [None])[0]
        halves = cohorts.like_for_like_change(spark, data_dir).groupBy("group").agg(F.first("group_mean").alias("mean"))
        after = models.path_means(table("exposure_event_study")).first()
        drift = {part: models.path_means(table("remote_triple_difference"), f"beta_{part}").first()["post_mean"] for part in ("onsite", "remote")}
        figures = {
            "pc1_share": first(exposure.exposure_first_component(spark, data_dir), "variance_share"),
            "post_shift": first(table("posting_twfe"), "coef"),
            "exposure_r2": first(models.posting_twfe_exposure(spark, data_dir), "partial_r2"),
            "path_before": after["pre_mean"],
            "path_after": after["post_mean"],
            "path_r2": first(models.explained_by_exposure(spark, event), "partial_r2"),
            "onsite_after": drift["onsite"],
            "remote_after": drift["remote"],
            "gap_after": None if None in drift.values() else drift["remote"] - drift["onsite"],
            "office_high": first(halves.where("group = 'high'"), "mean"),
            "office_low": first(halves.where("group = 'low'"), "mean"),
            "change_r": first(cohorts.change_vs_exposure(spark, data_dir), "r"),
            "series_r2": first(table("pre_cutoff_ols").join(series.lead_pair(spark, data_dir), ["x_name", "y_name"]), "r2"),
        }
    return spark.createDataFrame(list(figures.items()), "figure string, value double")


def _differs(table: DataFrame, column: str) -> Column:
    """Whether a column differs between the rows ``old`` and ``new``; NULL equals NULL."""
    old, new = F.col(f"old.{column}"), F.col(f"new.{column}")
    if table.schema[column].dataType.typeName() != "double":
        return ~old.eqNullSafe(new)
    near = F.abs(old - new) <= CLOSE * F.greatest(F.abs(old), F.abs(new))
    return ~(old.eqNullSafe(new) | F.coalesce(near, F.lit(False)))


def compare_versions(old: DataFrame, new: DataFrame, key: list[str]) -> DataFrame:
    """Rows in two versions of a table, and keys that were added, removed or changed; one row."""
    rows = lambda table, name: table.select(*key, F.struct(*[c for c in table.columns if c not in key], F.lit(True).alias("_present")).alias(name))
    both = rows(old, "old").join(rows(new, "new"), key, "full")
    added, removed = F.col("old").isNull(), F.col("new").isNull()
    changed = F.lit(False)
    for column in (c for c in new.columns if c not in key):
        changed = changed | _differs(new, column)
    return both.agg(F.count("old").alias("n_old"), F.count("new").alias("n_new"), F.count_if(added).alias("n_added"),
                    F.count_if(removed).alias("n_removed"), F.count_if(~added & ~removed & changed).alias("n_changed"))


def results_versions(spark: SparkSession, data_dir: str, before: dt.datetime = dt.datetime(2024, 1, 1),
                     root: str | None = None) -> DataFrame:
    """What changed in each result table between the data published before a UTC time and all data.

    Both states are published as whole versions under ``root``, where they stay readable.
    """
    root = root or results_root(spark, data_dir, "versions")
    published = []
    for folder in (as_of(data_dir, before), data_dir):
        with one_state(spark, folder):
            tables = {name: getattr(job, "compute", job)(spark, folder) for name, (job, _) in TABLES.items()}
            published.append(publish(spark, root, tables))
    out = None
    for name, (_, key) in TABLES.items():
        row = compare_versions(*(read_version(spark, root, name, v) for v in published), key).select(F.lit(name).alias("result"), "*")
        out = row if out is None else out.union(row)
    return out
