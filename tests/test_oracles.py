"""Each job with a SQL statement of its result is compared with DuckDB over the
same tables."""

import pytest

from panelspark.plans import cohorts as c
from panelspark.plans import comparisons as v
from panelspark.plans import deliveries as d
from panelspark.plans import exposure as e
from panelspark.plans import models as m
from panelspark.plans import occupations as o
from panelspark.plans import postings as p
from panelspark.plans import series as s
from panelspark.streaming import deliveries as st
from tests.compare import assert_same, duck

CASES = [
    (d.posting_delivery_ingest, d.CURRENT_POSTINGS_SQL, ["sector_name", "region", "variant", "obs_date"]),
    (d.remote_share_ingest, d.CURRENT_SHARES_SQL, ["sector_name", "region", "obs_date"]),
    (d.posting_late_delivery_audit, d.LATE_DELIVERY_AUDIT_SQL, ["sector_name", "region", "variant"]),
    (d.posting_revision_audit, d.REVISION_AUDIT_SQL, ["sector_name", "region", "variant", "obs_date"]),
    (d.delivery_duplicate_audit, d.DUPLICATE_AUDIT_SQL, ["feed"]),
    (d.posting_value_quality, d.VALUE_QUALITY_SQL, ["sector_name", "variant"]),
    (p.posting_monthly_panel, p.MONTHLY_PANEL_SQL, ["sector_name", "region", "variant", "month"]),
    (p.remote_share_monthly_panel, p.SHARE_MONTHLY_PANEL_SQL, ["sector_name", "region", "month"]),
    (p.posting_pre_post_change, p.PRE_POST_CHANGE_SQL, ["sector_name", "region"]),
    (p.sector_pre_post_change, p.SECTOR_PRE_POST_CHANGE_SQL, ["sector_name"]),
    (p.posting_treatment_features, p.TREATMENT_FEATURES_SQL, ["sector_name", "region", "obs_date"]),
    (p.posting_panel_profile, p.PANEL_PROFILE_SQL, None),
    (p.posting_rebased_index, p.REBASED_INDEX_SQL, ["sector_name", "region", "month"]),
    (p.posting_base_to_late_change, p.BASE_TO_LATE_SQL, ["sector_name", "region"]),
    (p.remote_share_baseline, p.SHARE_BASELINE_SQL, ["sector_name", "region"]),
    (p.remote_share_decomposition, p.DECOMPOSITION_SQL, ["sector_name", "region", "month"]),
    (s.quote_ingest, s.QUOTE_INGEST_SQL, ["symbol", "month"]),
    (s.series_ingest, s.SERIES_INGEST_SQL, ["series_id", "month"]),
    (s.daily_series_monthly, s.DAILY_MONTHLY_SQL, ["series_id", "month"]),
    (s.series_latest_value, s.LATEST_VALUE_SQL, ["name"]),
    (s.series_gap_report, s.GAP_REPORT_SQL, ["series_id", "month"]),
    (s.series_repeat_report, s.REPEAT_REPORT_SQL, ["series_id", "observation_date"]),
    (o.occupation_weights, o.OCCUPATION_WEIGHTS_SQL, ["occ_code"]),
    (o.scores_to_new_codes, o.SCORES_TO_NEW_CODES_SQL, ["occ_code"]),
    (o.task_rating_rollup, o.TASK_RATING_ROLLUP_SQL, ["occ_code"]),
    (o.occupation_score_matrix, o.SCORE_MATRIX_SQL, ["occ_code"]),
    (o.score_coverage_audit, o.COVERAGE_AUDIT_SQL, ["source", "occ_code"]),
    (o.sector_code_mapping, o.SECTOR_MAPPING_SQL, ["occ_code"]),
    (o.sector_code_counts, o.SECTOR_CODE_COUNTS_SQL, ["sector_name"]),
    (o.crosswalk_change_types, o.CROSSWALK_CHANGE_TYPES_SQL, ["old_code"]),
    (e.sector_weighted_scores, e.WEIGHTED_SCORES_SQL, ["sector_name"]),
    (e.exposure_standardize, e.STANDARDIZE_SQL, ["sector_name"]),
    (e.exposure_composite_mean, e.COMPOSITE_MEAN_SQL, ["sector_name"]),
    (e.exposure_correlation_matrix, e.CORRELATION_MATRIX_SQL, ["measure_a", "measure_b"]),
    (e.exposure_weight_scaling, e.WEIGHT_SCALING_SQL, ["sector_name"]),
    (o.sector_rule_overlap_audit, o.RULE_OVERLAP_SQL, ["occ_code"]),
    (s.series_alignment, s.SERIES_ALIGNMENT_SQL, ["month", "name"]),
    (s.pre_cutoff_ols, s.PRE_CUTOFF_OLS_SQL, ["x_name", "y_name"]),
    (s.series_calibration, s.SERIES_CALIBRATION_SQL, ["x_name", "y_name", "month"]),
    (c.change_vs_exposure, c.CHANGE_VS_EXPOSURE_SQL, None),
    (e.unscored_panel_sectors, e.UNSCORED_SECTORS_SQL, ["sector_name"]),
    (d.posting_quarantine_rows, d.POSTING_QUARANTINE_SQL, ["sector_name", "region", "variant", "obs_date"]),
    (d.posting_version_history, d.VERSION_HISTORY_SQL, ["sector_name", "region", "variant", "obs_date", "version"]),
    (e.exposure_pair_lines, e.PAIR_LINES_SQL, ["x_name", "y_name"]),
    (d.share_quarantine_rows, d.SHARE_QUARANTINE_SQL, ["sector_name", "region", "obs_date"]),
    (e.exposure_first_component, e.FIRST_COMPONENT_SQL, ["sector_name"]),
    (e.sector_exposure_index, e.EXPOSURE_INDEX_SQL, ["sector_name"]),
    (e.exposure_median_split, e.MEDIAN_SPLIT_SQL, ["sector_name"]),
    (e.exposure_histogram, e.HISTOGRAM_SQL, ["measure", "bin"]),
    (e.weighted_exposure_correlation, e.WEIGHTED_CORRELATION_SQL, ["measure_a", "measure_b"]),
    (c.exposure_halves_index, c.HALVES_INDEX_SQL, ["half", "month"]),
    (c.weighted_group_index, c.GROUP_INDEX_SQL, ["group_label", "month"]),
    (c.halves_latest_gap, c.HALVES_LATEST_GAP_SQL, ["half"]),
    (c.like_for_like_change, c.LIKE_FOR_LIKE_SQL, ["sector_name", "region"]),
    (c.exposure_line_fits, c.LINE_FITS_SQL, ["measure"]),
    (s.quote_dividends, s.QUOTE_DIVIDENDS_SQL, ["symbol", "trade_date"]),
    (m.regime_exposure_features, m.REGIME_FEATURES_SQL, ["sector_name", "region", "obs_date"]),
    (m.triple_difference_drops, m.TRIPLE_DIFFERENCE_DROPS_SQL, None),
    (st.remote_share_stream_current, st.SHARE_STREAM_CURRENT_SQL, ["sector_name", "region", "obs_date"]),
    (st.posting_daily_refresh, st.LAST_DAY_REFRESH_SQL, ["sector_name", "region", "variant", "month"]),
    (s.pre_cutoff_ols_diagnostics, s.RESIDUAL_DIAGNOSTICS_SQL, ["x_name", "y_name"]),
    (d.posting_delivery_withdrawal, d.WITHDRAWAL_SQL, ["sector_name", "region", "variant", "obs_date"]),
    (v.matched_sector_gap, v.MATCHED_GAP_SQL, ["sector_name", "region"]),
    (v.posting_count_index, v.COUNT_INDEX_SQL, ["sector_name", "month"]),
    (st.posting_stream_current, d.CURRENT_POSTINGS_SQL, ["sector_name", "region", "variant", "obs_date"]),
    (st.posting_stream_monthly, p.MONTHLY_PANEL_SQL, ["sector_name", "region", "variant", "month"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, keys, scale):
    data_dir = f"{data_root}/{scale}"
    assert_same(job(spark, data_dir), duck(data_dir), sql, keys)


ORDERED = [(p.posting_pre_post_change, p.PRE_POST_CHANGE_SQL), (p.sector_pre_post_change, p.SECTOR_PRE_POST_CHANGE_SQL),
           (o.sector_code_counts, o.SECTOR_CODE_COUNTS_SQL)]


@pytest.mark.parametrize("job,sql", ORDERED, ids=[j[0].__name__ for j in ORDERED])
def test_ordered_jobs_keep_the_stated_order(spark, sf01, job, sql):
    got = [r[0] for r in job(spark, sf01).collect()]
    want = duck(sf01).execute(sql).df().iloc[:, 0].tolist()
    assert got == want
