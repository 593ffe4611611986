"""Check that every query expressible in SQL exactly matches its reference SQL result."""

import pytest

from tests.support import assert_matches_sql, assert_rows, run_sql
from wavebook.queries import catalog, estimates, labels, quality, raw, waves
from wavebook.queries.sql import statement
from wavebook.sources.tables import INTERVIEW_VARIABLES, TEXT_VARIABLES

QUERIES = [
    raw.manifest_artifacts,
    raw.choose_label_source,
    raw.available_waves,
    raw.pending_releases,
    raw.pending_waves,
    labels.resolve_formats,
    labels.mask_sentinels,
    labels.code_key,
    labels.dictionary_drift,
    labels.attach_labels,
    labels.attach_labels_corrected,
    labels.attach_percentiles,
    labels.harmonize_variables,
    labels.prevalence_by_state_year,
    labels.prevalence_trend,
    labels.label_frequency,
    labels.respondents_by_year,
    labels.valid_responses,
    labels.codebook_frequencies,
    waves.write_waves,
    waves.scan_waves,
    waves.column_inventory,
    waves.materialize_unified,
    catalog.build_variable_labels,
    catalog.describe_variable,
    catalog.list_codes,
    catalog.search_variables,
    estimates.weighted_estimates,
    estimates.state_map,
    estimates.age_standardized_prevalence,
    estimates.weighted_crosstab,
    estimates.prevalence_cube,
    estimates.weighted_quantiles,
    estimates.pooled_trend,
    estimates.era_break,
    estimates.design_standard_errors,
    estimates.state_standard_errors,
    estimates.weight_diagnostics,
    quality.validate_interviews,
    quality.merge_corrections,
    quality.variable_profile,
    quality.precision_loss_audit,
    quality.item_nonresponse,
    quality.sentinel_loss_audit,
]


def test_preview_returns_first_records_with_labels(spark, folder):
    expected = run_sql(folder, "FROM ${attach_labels} ORDER BY record_id LIMIT 5")
    preview_df = labels.preview(spark, folder)
    assert set(INTERVIEW_VARIABLES) < set(preview_df.columns)
    assert_rows(preview_df.select(*expected.columns), expected.fetchall())


def test_compact_waves_downcasts_numeric_columns_except_identifiers(spark, folder):
    def build_select_expr(name):
        numeric_expr = f"nullif({name}, 'nan')"
        downcast_expr = f"coalesce(try_cast({numeric_expr} AS FLOAT), {numeric_expr} * 'inf'::DOUBLE)"
        value_expr = numeric_expr if name in ("seqno", "_psu") else downcast_expr
        return f"{name if name in TEXT_VARIABLES else value_expr} AS {name.upper()}"

    columns = ", ".join(map(build_select_expr, INTERVIEW_VARIABLES))
    expected_sql = f'SELECT survey_year AS "YEAR", record_id AS RECORD_ID, {columns} FROM interviews'
    assert_matches_sql(waves.compact_waves(spark, folder), folder, expected_sql)
