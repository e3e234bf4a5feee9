"""Every preset gives the rows its SQL states, run by DuckDB over the same tables.

Runs on the dirty sample (nulls, repeats, repeated keys) and on sf0.01.
"""

from __future__ import annotations

import pytest

from panelkit.plans import audit, charts, clustering, comparisons, daily, derived, indicators, jobs, places, reports, survey, yearly
from tests.conftest import as_rows, duck, ordered_rows

CASES = [
    (reports.monthly_report, reports.MONTHLY_REPORT_SQL, False),
    (reports.restated_months, reports.RESTATED_MONTHS_SQL, False),
    (reports.indicator_correlations, reports.INDICATOR_CORRELATIONS_SQL, False),
    (places.resolve_place_names, places.RESOLVE_PLACE_NAMES_SQL, False),
    (places.place_profiles, places.PLACE_PROFILES_SQL, False),
    (jobs.month_most_cases_relative, jobs.MONTH_MOST_CASES_RELATIVE_SQL, True),
    (jobs.stored_panel_month, jobs.STORED_PANEL_MONTH_SQL, False),
    (comparisons.compare_period_totals, comparisons.COMPARE_PERIOD_TOTALS_SQL, True),
    (derived.epidemic_peaks, derived.EPIDEMIC_PEAKS_SQL, False),
    (jobs.month_most_cases, jobs.MONTH_MOST_CASES_SQL, True),
    (jobs.ingest_daily_reports, jobs.INGEST_DAILY_REPORTS_SQL, False),
    (daily.select_measures, daily.SELECT_MEASURES_SQL, False),
    (daily.on_date, daily.ON_DATE_SQL, False),
    (daily.on_date_entity, daily.ON_DATE_ENTITY_SQL, False),
    (daily.period_series, daily.PERIOD_SERIES_SQL, False),
    (daily.month_daily, daily.MONTH_DAILY_SQL, False),
    (daily.month_daily_entity, daily.MONTH_DAILY_ENTITY_SQL, False),
    (daily.cumulative_on_date, daily.CUMULATIVE_ON_DATE_SQL, False),
    (daily.cumulative_as_of, daily.CUMULATIVE_AS_OF_SQL, False),
    (daily.month_by_entity, daily.MONTH_BY_ENTITY_SQL, False),
    (daily.month_mean_by_entity, daily.MONTH_MEAN_BY_ENTITY_SQL, False),
    (daily.monthly_all_entities, daily.MONTHLY_ALL_ENTITIES_SQL, False),
    (daily.monthly_series, daily.MONTHLY_SERIES_SQL, True),
    (daily.month_by_group, daily.MONTH_BY_GROUP_SQL, False),
    (daily.group_monthly_series, daily.GROUP_MONTHLY_SERIES_SQL, False),
    (daily.cumulative_by_group, daily.CUMULATIVE_BY_GROUP_SQL, False),
    (daily.month_fewest_cases, daily.MONTH_FEWEST_CASES_SQL, True),
    (daily.month_most_deaths, daily.MONTH_MOST_DEATHS_SQL, True),
    (daily.month_fewest_deaths, daily.MONTH_FEWEST_DEATHS_SQL, True),
    (daily.cumulative_most_cases, daily.CUMULATIVE_MOST_CASES_SQL, True),
    (daily.cumulative_fewest_cases, daily.CUMULATIVE_FEWEST_CASES_SQL, True),
    (daily.cumulative_most_deaths, daily.CUMULATIVE_MOST_DEATHS_SQL, True),
    (daily.cumulative_fewest_deaths, daily.CUMULATIVE_FEWEST_DEATHS_SQL, True),
    (comparisons.compare_period, comparisons.COMPARE_PERIOD_SQL, True),
    (comparisons.compare_month, comparisons.COMPARE_MONTH_SQL, True),
    (comparisons.compare_monthly, comparisons.COMPARE_MONTHLY_SQL, True),
    (indicators.indicator_entity, indicators.INDICATOR_ENTITY_SQL, False),
    (indicators.indicator_all, indicators.INDICATOR_ALL_SQL, True),
    (indicators.indicator_latest_all, indicators.INDICATOR_LATEST_ALL_SQL, False),
    (indicators.indicator_top, indicators.INDICATOR_TOP_SQL, True),
    (indicators.indicator_bottom, indicators.INDICATOR_BOTTOM_SQL, True),
    (indicators.indicator_group_stats, indicators.INDICATOR_GROUP_STATS_SQL, False),
    (indicators.top_per_group, indicators.TOP_PER_GROUP_SQL, False),
    (indicators.bottom_per_group, indicators.BOTTOM_PER_GROUP_SQL, False),
    (indicators.economic_profile, indicators.ECONOMIC_PROFILE_SQL, False),
    (indicators.economic_by_group, indicators.ECONOMIC_BY_GROUP_SQL, True),
    (indicators.population_profile, indicators.POPULATION_PROFILE_SQL, False),
    (indicators.population_by_group, indicators.POPULATION_BY_GROUP_SQL, False),
    (indicators.indicator_labels, indicators.INDICATOR_LABELS_SQL, False),
    (yearly.ingest_yearly_series, yearly.INGEST_YEARLY_SERIES_SQL, False),
    (yearly.yearly_value, yearly.YEARLY_VALUE_SQL, False),
    (yearly.yearly_top, yearly.YEARLY_TOP_SQL, True),
    (yearly.yearly_bottom, yearly.YEARLY_BOTTOM_SQL, True),
    (yearly.yearly_top_region, yearly.YEARLY_TOP_REGION_SQL, True),
    (yearly.yearly_bottom_region, yearly.YEARLY_BOTTOM_REGION_SQL, True),
    (yearly.yearly_mean, yearly.YEARLY_MEAN_SQL, False),
    (yearly.yearly_mean_region, yearly.YEARLY_MEAN_REGION_SQL, False),
    (yearly.latest_yearly_value, yearly.LATEST_YEARLY_VALUE_SQL, False),
    (yearly.region_of, yearly.REGION_OF_SQL, False),
    (yearly.ingest_geography, yearly.INGEST_GEOGRAPHY_SQL, False),
    (yearly.unmatched_yearly_names, yearly.UNMATCHED_YEARLY_NAMES_SQL, False),
    (survey.ingest_survey, "WITH " + survey.SURVEY_LONG_SQL + " SELECT * FROM survey", False),
    (survey.survey_importance, survey.SURVEY_IMPORTANCE_SQL, False),
    (survey.survey_safety, survey.SURVEY_SAFETY_SQL, False),
    (survey.survey_effectiveness, survey.SURVEY_EFFECTIVENESS_SQL, False),
    (survey.unmatched_survey_names, survey.UNMATCHED_SURVEY_NAMES_SQL, False),
    (derived.fill_gap_days, derived.FILL_GAP_DAYS_SQL, False),
    (derived.running_total, derived.RUNNING_TOTAL_SQL, False),
    (derived.smoothed_measures, derived.SMOOTHED_MEASURES_SQL, False),
    (derived.per_million, derived.PER_MILLION_SQL, False),
    (derived.world_rows, derived.WORLD_ROWS_SQL, False),
    (audit.compare_revisions, audit.COMPARE_REVISIONS_SQL, False),
    (audit.report_quality_issues, audit.REPORT_QUALITY_ISSUES_SQL, False),
    (audit.panel_as_of, audit.PANEL_AS_OF_SQL, False),
    (clustering.latest_features, clustering.LATEST_FEATURES_SQL, False),
    (clustering.features_with_survey, clustering.FEATURES_WITH_SURVEY_SQL, False),
    (clustering.features_with_yearly, clustering.FEATURES_WITH_YEARLY_SQL, False),
    (clustering.entity_ordinal, clustering.ENTITY_ORDINAL_SQL, False),
    (clustering.standardize, clustering.STANDARDIZE_SQL, False),
    (clustering.silhouette, clustering.SILHOUETTE_SQL, False),
    (charts.line_series, charts.LINE_SERIES_SQL, True),
    (charts.monthly_bars, charts.MONTHLY_BARS_SQL, True),
    (charts.category_bars, charts.CATEGORY_BARS_SQL, False),
    (charts.share_of_total, charts.SHARE_OF_TOTAL_SQL, False),
    (charts.calendar_labels, charts.CALENDAR_LABELS_SQL, False),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_its_sql(spark, data_root, folder, job, sql, ordered):
    tables_dir = f"{data_root}/{folder}"
    got = job(spark, tables_dir).collect()
    want = duck(tables_dir).sql(sql).fetchall()
    assert as_rows(got) == as_rows(want)
    if ordered:
        assert ordered_rows(got) == ordered_rows(want)
