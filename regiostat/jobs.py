"""Names of the runnable jobs, for the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from regiostat.plans import (
    age_bands,
    cases,
    comparisons,
    districts,
    exports,
    feeds,
    forecast,
    history,
    listing,
    merge,
    nowcast,
    quality,
    record_changes,
    refresh,
    reports,
    snapshots,
    vaccinations,
)
from regiostat.streaming import listing_stream, silence_stream, snapshot_stream, weekly_stream

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # Tables
    "district_register_load": districts.district_register_load,
    "cases_table_build": cases.cases_table_build,
    "vaccinations_table_build": vaccinations.vaccinations_table_build,
    "vaccination_staging_load": vaccinations.vaccination_staging_load,
    "case_snapshot_scan": feeds.case_snapshot_scan,
    # Refresh and setup
    "warehouse_init": refresh.warehouse_init,
    "daily_refresh": refresh.daily_refresh,
    "refresh_backfill": refresh.refresh_backfill,
    "quality_report": quality.quality_report,
    "cases_incremental_merge": merge.cases_incremental_merge,
    "vaccination_correction_rules": merge.vaccination_correction_rules,
    "snapshot_refresh_stream": snapshot_stream.snapshot_refresh_stream,
    # Feeds and listings
    "case_feed_validation": feeds.case_feed_validation,
    "case_feed_landing": feeds.case_feed_landing,
    "page_links": listing.page_links,
    "listing_links": listing.listing_links,
    "latest_case_file": listing.latest_case_file,
    "listing_watch_stream": listing_stream.listing_watch_stream,
    "refresh_run_plan": listing.refresh_run_plan,
    "districts_csv_export": exports.districts_csv_export,
    "vaccination_key_quarantine": exports.vaccination_key_quarantine,
    # Reports
    "incidence_report": reports.incidence_report,
    "vaccination_coverage_report": reports.vaccination_coverage_report,
    "state_incidence_daily": reports.state_incidence_daily,
    "national_incidence_daily": reports.national_incidence_daily,
    "cases_rollup": reports.cases_rollup,
    "incidence_top_districts": reports.incidence_top_districts,
    "incidence_threshold_streaks": reports.incidence_threshold_streaks,
    "incidence_week_over_week": reports.incidence_week_over_week,
    "district_peak_incidence": reports.district_peak_incidence,
    "incidence_state_ranking": reports.incidence_state_ranking,
    "approx_incidence_quantiles": reports.approx_incidence_quantiles,
    "published_incidence_history": reports.published_incidence_history,
    "coverage_by_state": reports.coverage_by_state,
    "coverage_milestones": reports.coverage_milestones,
    "booster_share_by_district": reports.booster_share_by_district,
    "monthly_vaccinations_by_state": reports.monthly_vaccinations_by_state,
    "coverage_incidence_correlation": reports.coverage_incidence_correlation,
    "incidence_coverage_regression": reports.incidence_coverage_regression,
    "district_daily_panel": reports.district_daily_panel,
    "unmatched_district_keys": reports.unmatched_district_keys,
    "incidence_forecast": forecast.incidence_forecast,
    "incidence_forecast_backtest": forecast.incidence_forecast_backtest,
    "death_incidence_report": reports.death_incidence_report,
    "vaccinations_by_state_and_age_group": reports.vaccinations_by_state_and_age_group,
    "register_consistency_check": districts.register_consistency_check,
    "deaths_rolling_by_district": cases.deaths_rolling_by_district,
    "cases_calendar_rolling": cases.cases_calendar_rolling,
    "weekly_cases_by_district": cases.weekly_cases_by_district,
    "district_date_gaps": cases.district_date_gaps,
    # Snapshot monitoring
    "cases_by_age_sex": snapshots.cases_by_age_sex,
    "case_fatality_by_age_group": snapshots.case_fatality_by_age_group,
    "reporting_delay_distribution": snapshots.reporting_delay_distribution,
    "late_reports": snapshots.late_reports,
    "new_reports_per_snapshot": snapshots.new_reports_per_snapshot,
    "snapshot_row_counts": snapshots.snapshot_row_counts,
    "repeated_case_rows": snapshots.repeated_case_rows,
    "objectid_conflicts": snapshots.objectid_conflicts,
    "approx_distinct_case_records": snapshots.approx_distinct_case_records,
    "case_age_state_cube": snapshots.case_age_state_cube,
    "case_column_profile": snapshots.case_column_profile,
    "snapshot_corrections": snapshots.snapshot_corrections,
    "case_snapshot_replay": snapshots.case_snapshot_replay,
    "vaccination_dose_mix_daily": snapshots.vaccination_dose_mix_daily,
    "vaccinations_by_age_group": snapshots.vaccinations_by_age_group,
    "vaccination_file_corrections": snapshots.vaccination_file_corrections,
    # History, nowcasts, comparisons and streams
    "fact_history": history.fact_history,
    "facts_by_age_band": age_bands.facts_by_age_band,
    "onset_nowcast": nowcast.onset_nowcast,
    "reproduction_number": nowcast.reproduction_number,
    "incidence_with_coverage": comparisons.incidence_with_coverage,
    "outbreak_overlaps": comparisons.outbreak_overlaps,
    "coverage_by_residence": comparisons.coverage_by_residence,
    "snapshot_record_changes": record_changes.snapshot_record_changes,
    "distinct_records_by_snapshot_range": record_changes.distinct_records_by_snapshot_range,
    "weekly_cases_stream": weekly_stream.weekly_cases_stream,
    "silent_district_alarms": silence_stream.silent_district_alarms,
}
