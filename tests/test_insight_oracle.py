"""Data-quality, feed, drill-down and profile queries against their reference SQL."""

from __future__ import annotations

import pytest

from deskflow.plans import (
    analytics, analytics_sql, closing, closing_sql, feed, feed_sql, matching, matching_sql, profiles, profiles_sql, quality, quality_sql,
    trends, trends_sql,
)
from tests.compare import assert_same_bag, duck_rows, spark_rows

CASES = [
    (quality, "repeated_occ_rows", quality_sql.REPEATED_OCC_ROWS_SQL),
    (quality, "feed_gaps", quality_sql.FEED_GAPS_SQL),
    (quality, "unknown_location_transactions", quality_sql.UNKNOWN_LOCATION_TRANSACTIONS_SQL),
    (quality, "capacity_reconciliation", quality_sql.CAPACITY_RECONCILIATION_SQL),
    (quality, "goal_coverage", quality_sql.GOAL_COVERAGE_SQL),
    (quality, "target_coverage", quality_sql.TARGET_COVERAGE_SQL),
    (quality, "domain_collisions", quality_sql.DOMAIN_COLLISIONS_SQL),
    (quality, "override_conflicts", quality_sql.OVERRIDE_CONFLICTS_SQL),
    (quality, "override_edits", quality_sql.OVERRIDE_EDITS_SQL),
    (quality, "churn_moveout_reconciliation", quality_sql.CHURN_MOVEOUT_RECONCILIATION_SQL),
    (quality, "account_name_variants", quality_sql.ACCOUNT_NAME_VARIANTS_SQL),
    (feed, "transaction_dedup", feed_sql.TRANSACTION_DEDUP_SQL),
    (feed, "late_transactions", feed_sql.LATE_TRANSACTIONS_SQL),
    (feed, "sales_restatement", feed_sql.SALES_RESTATEMENT_SQL),
    (analytics, "location_utilization", analytics_sql.LOCATION_UTILIZATION_SQL),
    (analytics, "region_occupancy_trend", analytics_sql.REGION_OCCUPANCY_TREND_SQL),
    (analytics, "trailing_sales_by_region", analytics_sql.TRAILING_SALES_BY_REGION_SQL),
    (analytics, "sales_goal_attainment_ytd", analytics_sql.SALES_GOAL_ATTAINMENT_YTD_SQL),
    (analytics, "top_accounts_by_region", analytics_sql.TOP_ACCOUNTS_BY_REGION_SQL),
    (analytics, "account_tenure", analytics_sql.ACCOUNT_TENURE_SQL),
    (analytics, "account_occupancy_streaks", analytics_sql.ACCOUNT_OCCUPANCY_STREAKS_SQL),
    (analytics, "account_retention_cohorts", analytics_sql.ACCOUNT_RETENTION_COHORTS_SQL),
    (analytics, "organization_occupancy", analytics_sql.ORGANIZATION_OCCUPANCY_SQL),
    (analytics, "hot_desk_share", analytics_sql.HOT_DESK_SHARE_SQL),
    (analytics, "net_desk_change", analytics_sql.NET_DESK_CHANGE_SQL),
    (analytics, "vacancy_by_location", analytics_sql.VACANCY_BY_LOCATION_SQL),
    (analytics, "sales_by_location", analytics_sql.SALES_BY_LOCATION_SQL),
    (analytics, "account_sales_rank", analytics_sql.ACCOUNT_SALES_RANK_SQL),
    (analytics, "retention_decomposition", analytics_sql.RETENTION_DECOMPOSITION_SQL),
    (analytics, "location_churn", analytics_sql.LOCATION_CHURN_SQL),
    (analytics, "organization_sales", analytics_sql.ORGANIZATION_SALES_SQL),
    (analytics, "jv_sales_share", analytics_sql.JV_SALES_SHARE_SQL),
    (profiles, "profile_alias_index", profiles_sql.PROFILE_ALIAS_INDEX_SQL),
    (profiles, "profile_field_coverage", profiles_sql.PROFILE_FIELD_COVERAGE_SQL),
    (matching, "domain_suggestions", matching_sql.DOMAIN_SUGGESTIONS_SQL),
    (matching, "company_penetration", matching_sql.COMPANY_PENETRATION_SQL),
    (trends, "account_survival", trends_sql.ACCOUNT_SURVIVAL_SQL),
    (trends, "region_relocations", trends_sql.REGION_RELOCATIONS_SQL),
    (trends, "expected_late_sales", trends_sql.EXPECTED_LATE_SALES_SQL),
    (trends, "unusual_scorecard_months", trends_sql.UNUSUAL_SCORECARD_MONTHS_SQL),
    (trends, "location_ramp_up", trends_sql.LOCATION_RAMP_UP_SQL),
    (trends, "region_target_history", trends_sql.REGION_TARGET_HISTORY_SQL),
    (closing, "occupancy_rollforward", closing_sql.OCCUPANCY_ROLLFORWARD_SQL),
    (closing, "snapshot_freeze", closing_sql.SNAPSHOT_FREEZE_SQL),
]
IDS = [c[1] for c in CASES]


@pytest.mark.parametrize("mod,name,sql", CASES, ids=IDS)
def test_matches_sql_sf001(spark, sf01, duck01, mod, name, sql):
    assert_same_bag(spark_rows(getattr(mod, name)(spark, sf01)), duck_rows(duck01, sql), name)


@pytest.mark.parametrize("mod,name,sql", CASES, ids=IDS)
def test_matches_sql_odd(spark, odd, duck_odd, mod, name, sql):
    assert_same_bag(spark_rows(getattr(mod, name)(spark, odd)), duck_rows(duck_odd, sql), name)
