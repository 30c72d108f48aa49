"""Physical plans of every job: no cartesian or nested-loop joins, no row-at-a-time
Python UDFs, no window without a partition key, and pruned scans."""

import inspect
import re

import pytest

from panelspark.sources.tables import read_table
from panelspark.plans import cohorts, deliveries, exposure, models, occupations, postings, series

MODULES = [cohorts, deliveries, exposure, models, occupations, postings, series]


def _jobs():
    out = []
    for m in MODULES:
        for name, fn in inspect.getmembers(m, inspect.isfunction):
            if fn.__module__ != m.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            if [p.name for p in params[:2]] != ["spark", "data_dir"]:
                continue
            if any(p.default is inspect.Parameter.empty for p in params[2:]):
                continue
            if inspect.signature(fn).return_annotation not in ("DataFrame",):
                continue
            out.append((f"{m.__name__.rsplit('.', 1)[1]}.{name}", fn))
    return out


JOBS = _jobs()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name,job", JOBS, ids=[j[0] for j in JOBS])
def test_plan_shape(spark, sf001, name, job):
    plan = _plan(getattr(job, "compute", job)(spark, sf001))  # not of reading what it stores
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan
    for line in plan.splitlines():
        if re.search(r"\bWindow \[", line):
            assert "], [], [" not in line, line


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(postings.posting_pre_post_change.compute(spark, sf001))
    assert "PushedFilters: [IsNotNull(variant), IsNotNull(obs_date), EqualTo(variant,raw)" in plan
    plan = _plan(occupations.task_rating_rollup(spark, sf001))
    assert re.search(r"ReadSchema: struct<source:string,occ_code:string,score:double>", plan)


def test_dedup_is_a_hash_aggregate(spark, sf001):
    plan = _plan(deliveries.current_postings(read_table(spark, sf001, "posting_index")))
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def _combined_before_shuffle(plan: str) -> bool:
    """Whether the deliveries are aggregated in the tasks that read them."""
    steps = re.findall(r"(\w*Aggregate|Exchange|FileScan)\b", plan.split("Initial Plan")[0])
    scans = [i for i, step in enumerate(steps) if step == "FileScan"]
    assert scans
    return any(steps[i - 1] != "Exchange" for i in scans)


def test_withdrawal_groups_deliveries_after_their_shuffle(spark, sf001, monkeypatch):
    plans = []
    monkeypatch.setattr(deliveries, "materialize", lambda spark, df, name: plans.append(_plan(df)) or df)
    deliveries.posting_delivery_withdrawal(spark, sf001)
    assert len(plans) == 1 and not _combined_before_shuffle(plans[0])


def test_copies_are_counted_after_their_shuffle(spark, sf001):
    assert not _combined_before_shuffle(_plan(deliveries.delivery_duplicate_audit(spark, sf001)))


def test_current_rows_are_chosen_after_their_shuffle(spark, sf001):
    feed, shares = (read_table(spark, sf001, name) for name in ("posting_index", "remote_share"))
    merged = deliveries.upsert_latest(feed, feed, deliveries.POSTING_KEY, "published_at", ["value"])
    for rows in (deliveries.current_postings(feed), deliveries.current_shares(shares)):
        assert not _combined_before_shuffle(_plan(rows))
    assert not re.search(r"partial_max.*\n.*Union", _plan(merged))


def test_versions_take_one_shuffle_and_one_sort(spark, sf001):
    plan = _plan(deliveries.posting_versions(read_table(spark, sf001, "posting_index"))).split("Initial Plan")[0]
    assert plan.count("Exchange ") == plan.count("Sort [") == 1 and not _combined_before_shuffle(plan)
