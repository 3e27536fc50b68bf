"""Every job with an equivalent SQL statement returns the same rows as DuckDB running it.

Runs on the smallest tables and on the copy with nulls, repeats and
repeated keys.
"""

from __future__ import annotations

import os

import pytest

from litlake.plans import curation, followup, gold, ingest, layers, quality, serving, yearly
from litlake.streaming import live_gold, quarantine, silver, upsert
from tests.helpers import bag, duck, same_columns

PAIRS = {
    "gold_computed": (gold.gold_computed, gold.COMPUTED_GOLD_SQL),
    "gold_official": (gold.gold_official, gold.OFFICIAL_GOLD_SQL),
    "gold_official_three_way": (gold.gold_official_three_way, gold.OFFICIAL_GOLD_THREE_WAY_SQL),
    "gold_by_period": (gold.gold_by_period, gold.YEARLY_GOLD_SQL),
    "gold_by_state": (gold.gold_by_state, gold.STATE_GOLD_SQL),
    "preview_rows": (gold.preview_rows, gold.PREVIEW_ROWS_SQL),
    "published_vs_computed": (gold.published_vs_computed, gold.PUBLISHED_VS_COMPUTED_SQL),
    "share_met_by_state": (gold.share_met_by_state, gold.SHARE_MET_BY_STATE_SQL),
    "entity_stats": (gold.entity_stats, gold.ENTITY_STATS_SQL),
    "entity_period_stats": (gold.entity_period_stats, gold.ENTITY_PERIOD_STATS_SQL),
    "year_over_year_change": (yearly.year_over_year_change, yearly.YEAR_OVER_YEAR_SQL),
    "municipality_rank_in_state": (yearly.municipality_rank_in_state, yearly.RANK_IN_STATE_SQL),
    "state_ranking_by_year": (yearly.state_ranking_by_year, yearly.STATE_RANKING_SQL),
    "national_indicator_by_year": (yearly.national_indicator_by_year, yearly.NATIONAL_INDICATOR_SQL),
    "attendance_by_municipality": (yearly.attendance_by_municipality, yearly.ATTENDANCE_SQL),
    "state_target_gap": (yearly.state_target_gap, yearly.STATE_TARGET_GAP_SQL),
    "persistent_below": (yearly.persistent_below, yearly.PERSISTENT_BELOW_SQL),
    "top_entities_per_year": (yearly.top_entities_per_year, yearly.TOP_PER_YEAR_SQL),
    "join_targets": (yearly.join_targets, yearly.JOIN_TARGETS_SQL),
    "status_transitions": (yearly.status_transitions, yearly.STATUS_TRANSITIONS_SQL),
    "missing_municipality_years": (yearly.missing_municipality_years, yearly.MISSING_YEARS_SQL),
    "serving_view": (serving.serving_view, serving.SERVING_VIEW_SQL),
    "slice_indicators": (serving.slice_indicators, serving.SLICE_INDICATORS_SQL),
    "latest_period": (serving.latest_period, serving.LATEST_PERIOD_SQL),
    "filter_choices": (serving.filter_choices, serving.FILTER_CHOICES_SQL),
    "kpi_summary": (serving.kpi_summary, serving.KPI_SUMMARY_SQL),
    "kpi_cards": (serving.kpi_cards, serving.KPI_CARDS_SQL),
    "rate_by_state": (serving.rate_by_state, serving.RATE_BY_STATE_SQL),
    "rank_states": (serving.rank_states, serving.RANK_STATES_SQL),
    "status_distribution": (serving.status_distribution, serving.STATUS_DISTRIBUTION_SQL),
    "period_trend": (serving.period_trend, serving.PERIOD_TREND_SQL),
    "top_entities": (serving.top_entities, serving.TOP_ENTITIES_SQL),
    "dashboard_panel": (serving.dashboard_panel, serving.DASHBOARD_PANEL_SQL),
    "quality_gate": (quality.quality_gate, quality.QUALITY_GATE_SQL),
    "quality_gate_by_period": (quality.quality_gate_by_period, quality.QUALITY_GATE_BY_PERIOD_SQL),
    "check_score_range": (quality.check_score_range, quality.SCORE_RANGE_SQL),
    "gated_publish": (quality.gated_publish, quality.GATED_PUBLISH_SQL),
    "layer_row_counts": (quality.layer_row_counts, quality.LAYER_ROW_COUNTS_SQL),
    "clean_students": (curation.clean_students, curation.CLEAN_STUDENTS_SQL),
    "mask_absent_scores": (curation.mask_absent_scores, curation.MASK_ABSENT_SQL),
    "classify_students": (curation.classify_students, curation.CLASSIFY_STUDENTS_SQL),
    "upsert_students": (curation.upsert_students, curation.UPSERT_STUDENTS_SQL),
    "quarantine_students": (curation.quarantine_students, curation.QUARANTINE_SQL),
    "duplicate_student_report": (curation.duplicate_student_report, curation.DUPLICATE_REPORT_SQL),
    "orphan_municipality_codes": (curation.orphan_municipality_codes, curation.ORPHAN_CODES_SQL),
    "clean_municipalities": (curation.clean_municipalities, curation.CLEAN_MUNICIPALITIES_SQL),
    "late_arrivals": (curation.late_arrivals, curation.LATE_ARRIVALS_SQL),
    "check_state_codes": (curation.check_state_codes, curation.STATE_CODE_ISSUES_SQL),
    "latest_targets": (curation.latest_targets, curation.LATEST_TARGETS_SQL),
    "lake_inventory": (ingest.lake_inventory, ingest.LAKE_INVENTORY_SQL),
    "scan_delimited": (ingest.scan_delimited, ingest.STUDENT_CSV_SQL),
    "landing_schema_report": (ingest.landing_schema_report, ingest.LANDING_SCHEMA_SQL),
    "write_partitioned_gold": (layers.write_partitioned_gold, gold.YEARLY_GOLD_SQL),
    "incremental_year_refresh": (layers.incremental_year_refresh, gold.YEARLY_GOLD_SQL),
    "refresh_documents": (layers.refresh_documents, layers.OFFICIAL_DOCUMENTS_SQL),
    "gold_from_landing": (ingest.gold_from_landing, ingest.GOLD_FROM_LANDING_SQL),
    "indicator_revisions": (followup.indicator_revisions, followup.INDICATOR_REVISIONS_SQL),
    "schools_below_cutoff": (followup.schools_below_cutoff, followup.SCHOOLS_BELOW_CUTOFF_SQL),
    "stream_live_gold": (live_gold.stream_live_gold, live_gold.LIVE_GOLD_SQL),
    "stream_to_silver": (silver.stream_to_silver, silver.STREAMED_SILVER_SQL),
    "stream_quarantine": (quarantine.stream_quarantine, curation.QUARANTINE_SQL),
    "stream_upsert_students": (upsert.stream_upsert_students, curation.UPSERT_STUDENTS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_its_sql_statement(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    job, sql = PAIRS[name]
    result = job(spark, root)
    con = duck(root)
    assert same_columns(result, con.sql(sql))
    assert bag(result.collect()) == bag(con.execute(sql).fetchall())
