"""Check that jobs match their reference SQL on synthetic edge cases, sample data and empty tables."""

import pytest

from nightrate.plans import (
    accuracy,
    accuracy_sql,
    formulas,
    formulas_sql,
    ingest,
    ingest_sql,
    preparation,
    preparation_sql,
    profiles,
    profiles_sql,
    simulation,
    simulation_sql,
    streams,
    streams_sql,
    tuning,
    tuning_sql,
)
from tests.support.compare import assert_same_table

SQL_BY_JOB = {
    ingest.read_listing_files: ingest_sql.FILE_RECORDS,
    ingest.check_listing_files: ingest_sql.FILE_CHECKS,
    ingest.clean_header_names: ingest_sql.HEADER_NAMES,
    ingest.prepare_listing_files: ingest_sql.PREPARED_RECORDS,
    ingest.stage_listing_files: ingest_sql.STAGED_RECORDS,
    preparation.type_listing_columns: preparation_sql.TYPED_LISTINGS,
    preparation.prepare_listings: preparation_sql.PREPARED_LISTINGS,
    preparation.rejected_listings: preparation_sql.REJECTED_LISTINGS,
    preparation.split_by_listing: preparation_sql.LISTING_SPLIT,
    profiles.price_text_readings: profiles_sql.PARSED_PRICES,
    profiles.bathrooms_text_readings: profiles_sql.PARSED_BATHROOMS,
    profiles.unreadable_cells: profiles_sql.UNPARSEABLE_CELLS,
    profiles.null_counts: profiles_sql.NULL_COUNTS,
    profiles.nan_counts: profiles_sql.NAN_COUNTS,
    profiles.empty_counts: profiles_sql.EMPTY_COUNTS,
    profiles.missing_profile: profiles_sql.MISSING_PER_COLUMN,
    profiles.missing_by_snapshot: profiles_sql.MISSING_BY_SNAPSHOT,
    profiles.missing_patterns: profiles_sql.MISSING_PATTERNS,
    profiles.feature_summary: profiles_sql.FEATURE_SUMMARY,
    profiles.feature_correlations: profiles_sql.FEATURE_CORRELATIONS,
    formulas.formula_default_features: formulas_sql.DEFAULT_FEATURES,
    formulas.formula_interaction_features: formulas_sql.INTERACTION_FEATURES,
    formulas.formula_category_features: formulas_sql.CATEGORY_FEATURES,
    tuning.expand_tuning_grids: tuning_sql.GRID_CANDIDATES,
    accuracy.regression_metrics: accuracy_sql.REGRESSION_METRICS,
    accuracy.actual_vs_predicted_bins: accuracy_sql.PAIR_BINS,
    accuracy.worst_predictions: accuracy_sql.WORST_PREDICTIONS,
    accuracy.prediction_deciles: accuracy_sql.PREDICTION_DECILES,
    simulation.circle_hit_ratio: simulation_sql.RUN_ESTIMATES,
    simulation.pi_convergence: simulation_sql.RUNNING_ESTIMATES,
    streams.stream_listing_files: streams_sql.LOADED_FILES,
    streams.stream_model_table_upsert: streams_sql.CURRENT_LISTINGS,
    streams.stream_missing_counts: streams_sql.DAILY_MISSING_COUNTS,
    streams.stream_daily_metrics: streams_sql.DAILY_METRICS,
}


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, any_tables, job):
    assert_same_table(job(spark, any_tables.folder), any_tables.arrow(SQL_BY_JOB[job]))
