"""Versions of result tables: readers see whole versions only, and old ones stay."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from panelspark.plans import cohorts, deliveries, exposure, models, results, series
from panelspark.plans.postings import posting_monthly_panel
from panelspark.sources.releases import publish, read_version, versions
from panelspark.sources.tables import as_of, read_table


def test_failed_run_leaves_the_version_before(spark, tmp_path):
    root = str(tmp_path)
    good = spark.createDataFrame([(1, "a")], "id int, name string")
    assert versions(spark, root) == [] and publish(spark, root, {"one": good, "two": good}) == 1
    broken = good.withColumn("name", F.raise_error(F.lit("lost")).cast("string"))
    with pytest.raises(Exception, match="lost"):
        publish(spark, root, {"one": good.union(good), "two": broken})
    assert versions(spark, root) == [1] and read_version(spark, root, "one").count() == 1
    os.makedirs(tmp_path / "versions" / "00000002")  # what a run leaves that ends while it writes its manifest
    assert versions(spark, root) == [1]
    assert publish(spark, root, {"one": good.union(good)}) == 3 and versions(spark, root) == [1, 3]
    assert read_version(spark, root, "one").count() == 2 and read_version(spark, root, "two", 1).count() == 1
    with pytest.raises(ValueError, match="no table"):
        read_version(spark, root, "two")


def test_csv_tables_keep_texts(spark, tmp_path):
    # made-up names with separators, quotes, line breaks and white space
    rows = [(" a, b ", 0.1, None), ('say "hi"\nthere', None, dt.date(2024, 2, 29)), ("", 1e-300, None), (None, -0.0, None), ("é", 1 / 3, None)]
    table = spark.createDataFrame(rows, "name string, value double, day date")
    publish(spark, str(tmp_path), {"t": table}, "csv")
    back = read_version(spark, str(tmp_path), "t")
    assert back.schema == table.schema and sorted(map(repr, back.collect())) == sorted(map(repr, table.collect()))


def test_folder_as_of_a_time(spark, sf001):
    moment = dt.datetime(2023, 5, 1)
    early = read_table(spark, as_of(sf001, moment), "posting_index")
    want = read_table(spark, sf001, "posting_index").where("published_at < timestamp'2023-05-01 00:00:00'")
    assert 0 < early.count() == want.count() and read_table(spark, as_of(sf001, moment), "quotes").count() > 0


def test_deliveries_are_merged_into_the_stored_table(spark, sf001, tmp_path):
    for ingest in (deliveries.posting_delivery_ingest, deliveries.posting_version_history):
        root = str(tmp_path / ingest.__name__)
        ingest(spark, as_of(sf001, dt.datetime(2023, 5, 1)), root)
        grown, again = ingest(spark, sf001, root), ingest(spark, sf001, root)
        whole = ingest(spark, sf001)
        assert whole.count() == grown.count() == again.count() == whole.intersect(grown).count() == whole.intersect(again).count()
    reasons = {r[0] for r in read_version(spark, str(tmp_path / "posting_delivery_ingest"), "current_postings").select("reason").distinct().collect()}
    assert None in reasons and reasons <= {None, "null", "nan", "nonpositive"}


def test_withdrawn_deliveries_can_come_back(spark, sf001, tmp_path):
    root, before = str(tmp_path), deliveries.posting_delivery_ingest(spark, sf001)
    changed = deliveries.posting_delivery_withdrawal(spark, sf001, dt.datetime(2023, 1, 1), dt.datetime(2023, 7, 1), root)
    current, withdrawn = (read_version(spark, root, name) for name in ("current_postings", "withdrawn_deliveries"))
    assert {r[0] for r in changed.select("change").distinct().collect()} == {"restored", "removed"}
    assert current.count() == before.count() - changed.where("change = 'removed'").count()
    again = deliveries.upsert_latest(current, withdrawn, deliveries.POSTING_KEY, "published_at", ["value"])
    again = again.withColumn("value", deliveries.nan_to_null("value")).select(before.columns)
    assert again.count() == before.count() == again.intersect(before).count()


def test_release_gives_the_figures_of_single_jobs(spark, sf001, tmp_path):
    root = str(tmp_path)
    got = dict(map(tuple, results.results_release(spark, sf001, root).collect()))
    drift = models.remote_triple_difference(spark, sf001).where("month > '2022-11'").toPandas()
    change = cohorts.like_for_like_change(spark, sf001).toPandas().groupby("group").group_mean.first()
    event, fits = models.event_path_summary(spark, sf001).first(), series.pre_cutoff_ols(spark, sf001).toPandas()
    want = {
        "pc1_share": exposure.exposure_first_component(spark, sf001).first().variance_share, "post_shift": models.posting_twfe(spark, sf001).first().coef,
        "exposure_r2": models.posting_twfe_exposure(spark, sf001).first().partial_r2, "path_before": event.pre_mean, "path_after": event.post_mean,
        "path_r2": models.exposure_partial_r2(spark, sf001).first().partial_r2, "onsite_after": drift.beta_onsite.mean(),
        "remote_after": drift.beta_remote.mean(), "gap_after": drift.beta_gap.mean(), "office_high": change.get("high"), "office_low": change.get("low"),
        "change_r": cohorts.change_vs_exposure(spark, sf001).first().r,
        "series_r2": fits[(fits.x_name == fits.x_name.min()) & (fits.y_name == fits[fits.y_name.str.startswith("JO000M")].y_name.min())].r2.iloc[0]}
    assert list(got) == list(want)
    for figure, value in want.items():
        assert got[figure] == pytest.approx(value, rel=1e-6, abs=1e-9), figure
    assert versions(spark, root) == [1] and read_version(spark, root, "posting_pre_post_change").count() > 0


def test_versions_of_all_tables_are_compared(spark, sf001, tmp_path):
    root, moment = str(tmp_path), dt.datetime(2024, 1, 1)
    got = {r["result"]: r for r in results.results_versions(spark, sf001, moment, root).collect()}
    assert set(got) == set(results.TABLES) and versions(spark, root) == [1, 2]
    key = results.TABLES["posting_monthly_panel"][1]
    old, new = ({tuple(r[k] for k in key): r for r in posting_monthly_panel.compute(spark, d).collect()} for d in (as_of(sf001, moment), sf001))
    same = lambda a, b: abs(a.value - b.value) <= 1e-9 * abs(b.value) and a.n_days == b.n_days
    assert tuple(got["posting_monthly_panel"])[1:] == (
        len(old), len(new), len(new.keys() - old.keys()), len(old.keys() - new.keys()), sum(not same(old[k], new[k]) for k in old.keys() & new.keys()))
    assert got["sector_code_mapping"].n_old > 0 == got["sector_code_mapping"].n_changed
    for r in got.values():
        assert r.n_new == r.n_old + r.n_added - r.n_removed


def test_nulls_and_close_numbers_are_equal(spark):
    schema = "k int, a double, b string"
    old = spark.createDataFrame([(1, None, "x"), (2, 1.0, None), (3, 1.0, "x"), (4, None, None), (5, float("nan"), None), (6, 0.0, "")], schema)
    new = spark.createDataFrame([(1, None, "x"), (2, 1.0 + 1e-12, None), (3, 1.001, "x"), (4, 0.0, None), (5, float("nan"), None), (7, 0.0, "")], schema)
    assert tuple(results.compare_versions(old, new, ["k"]).first()) == (6, 6, 1, 1, 2)
