"""Reference SQL (DuckDB dialect) for the data-quality and reconciliation queries."""

from deskflow.plans import report_sql
from deskflow.plans.report_sql import over

_NORM = "lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'))"

REPEATED_OCC_ROWS_SQL = """
SELECT month, bom_or_eom, location_uuid, reservable_uuid, account_uuid, capacity, desk_occ,
       non_hotdesk_capacity, non_hotdesk_occ, COUNT(*) AS copies
FROM occ_cap GROUP BY ALL HAVING COUNT(*) > 1
"""

FEED_GAPS_SQL = """
WITH present AS (
  SELECT DISTINCT 'snapshot_desks' AS feed, CAST(date_trunc('month', month) AS DATE) AS month FROM snapshot_desks WHERE month IS NOT NULL
  UNION SELECT DISTINCT 'snapshot_occupied', CAST(date_trunc('month', month) AS DATE) FROM snapshot_occupied WHERE month IS NOT NULL
  UNION SELECT DISTINCT 'churn_events', CAST(date_trunc('month', month) AS DATE) FROM churn_events WHERE month IS NOT NULL
  UNION SELECT DISTINCT 'occ_cap', CAST(date_trunc('month', month) AS DATE) FROM occ_cap WHERE bom_or_eom = 'bom' AND month IS NOT NULL
  UNION SELECT DISTINCT 'desk_transactions', CAST(date_trunc('month', date_reserved_local) AS DATE) FROM desk_transactions WHERE date_reserved_local IS NOT NULL
),
spans AS (SELECT feed, MIN(month) AS lo, MAX(month) AS hi FROM present GROUP BY feed),
cal AS (SELECT feed, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM spans)
SELECT c.feed, c.month FROM cal c
WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.feed = c.feed AND p.month = c.month)
"""

UNKNOWN_LOCATION_TRANSACTIONS_SQL = """
SELECT t.*, CASE WHEN t.location_uuid IS NULL THEN 'null_location' ELSE 'unknown_location' END AS reason
FROM desk_transactions t
WHERE NOT EXISTS (SELECT 1 FROM locations l WHERE l.location_uuid = t.location_uuid)
"""

CAPACITY_RECONCILIATION_SQL = over("""
SELECT c.month, c.region, c.desk_cap_bom AS snapshot_capacity, l.desk_cap_bom AS live_capacity,
       l.desk_cap_bom - c.desk_cap_bom AS difference
FROM snapshot_capacity c JOIN live_utilization l ON l.month = c.month AND l.region = c.region
""", live_utilization=report_sql.LIVE_UTILIZATION_SQL, snapshot_capacity=report_sql.SNAPSHOT_CAPACITY_SQL)

GOAL_COVERAGE_SQL = over("""
, s AS (SELECT DISTINCT region, month FROM account_sales_by_region WHERE region IS NOT NULL),
g AS (SELECT DISTINCT user_selection AS region, month FROM sales_goals WHERE select_grouping = 'Region')
SELECT region, month, 'sales_only' AS side FROM s
WHERE NOT EXISTS (SELECT 1 FROM g WHERE g.region = s.region AND g.month = s.month)
UNION ALL
SELECT region, month, 'goal_only' FROM g
WHERE NOT EXISTS (SELECT 1 FROM s WHERE g.region = s.region AND g.month = s.month)
""", account_sales_by_region=report_sql.ACCOUNT_SALES_BY_REGION_SQL)

TARGET_COVERAGE_SQL = over("""
, p AS (SELECT DISTINCT region, month FROM prefer_snapshot)
SELECT region, month, 'missing_target' AS issue FROM p
WHERE NOT EXISTS (SELECT 1 FROM occupancy_targets t WHERE t.month_start_date = p.month AND t.region_name = p.region)
UNION ALL
SELECT region, month, 'zero_target' FROM p
WHERE EXISTS (SELECT 1 FROM occupancy_targets t WHERE t.month_start_date = p.month AND t.region_name = p.region
              AND t.members_target_amt = 0)
UNION ALL
SELECT DISTINCT region_name, NULL::DATE, 'unknown_region' FROM occupancy_targets t
WHERE NOT EXISTS (SELECT 1 FROM locations l WHERE l.region = t.region_name)
""", prefer_snapshot=report_sql.PREFER_SNAPSHOT_SQL)

DOMAIN_COLLISIONS_SQL = f"""
SELECT domain, COUNT(DISTINCT uuid) AS accounts, COUNT(*) AS requests
FROM (SELECT uuid, {_NORM.format(c='parent_domain')} AS domain FROM override_sheet) s
WHERE uuid IS NOT NULL AND domain IS NOT NULL AND domain <> ''
GROUP BY domain HAVING COUNT(DISTINCT uuid) >= 2
"""

OVERRIDE_CONFLICTS_SQL = """
SELECT company_uuid, COUNT(DISTINCT organization_uuid) AS organizations, COUNT(*) AS override_rows
FROM org_overrides WHERE company_uuid IS NOT NULL
GROUP BY company_uuid HAVING COUNT(DISTINCT organization_uuid) >= 2
"""

OVERRIDE_EDITS_SQL = f"""
SELECT DISTINCT s.uuid, s.parent_domain AS sheet_domain, o.parent_domain AS recorded_domain
FROM override_sheet s JOIN org_overrides o ON o.company_uuid = s.uuid
WHERE s.uuid IS NOT NULL AND (
  {_NORM.format(c='s.parent_domain')} IS NULL OR {_NORM.format(c='s.parent_domain')} = ''
  OR {_NORM.format(c='s.parent_domain')} IS DISTINCT FROM {_NORM.format(c='o.parent_domain')})
"""

CHURN_MOVEOUT_RECONCILIATION_SQL = """
WITH c AS (
  SELECT CAST(date_trunc('month', ce.month) AS DATE) AS month, l.region, SUM(ce.real_capacity) AS churn_desks
  FROM churn_events ce JOIN locations l ON l.location_uuid = ce.location_uuid
  WHERE l.region IS NOT NULL GROUP BY 1, 2
),
m AS (
  SELECT CAST(date_trunc('month', t.date_reserved_local) AS DATE) AS month, l.region, -SUM(t.desks_changed) AS moveout_desks
  FROM desk_transactions t JOIN locations l ON l.location_uuid = t.location_uuid
  WHERE l.region IS NOT NULL AND t.action_type = 'Move Out' GROUP BY 1, 2
)
SELECT COALESCE(c.month, m.month) AS month, COALESCE(c.region, m.region) AS region,
       CAST(COALESCE(c.churn_desks, 0) AS BIGINT) AS churn_desks,
       CAST(COALESCE(m.moveout_desks, 0) AS BIGINT) AS moveout_desks,
       CAST(COALESCE(c.churn_desks, 0) - COALESCE(m.moveout_desks, 0) AS BIGINT) AS difference
FROM c FULL OUTER JOIN m ON c.month = m.month AND c.region = m.region
"""

ACCOUNT_NAME_VARIANTS_SQL = """
SELECT t.account_uuid, t.variants, a.account_name AS canonical_name, t.transaction_rows
FROM (SELECT account_uuid, COUNT(DISTINCT account_name) AS variants, COUNT(*) AS transaction_rows
      FROM desk_transactions GROUP BY account_uuid HAVING COUNT(DISTINCT account_name) >= 2) t
LEFT JOIN accounts a ON a.account_uuid = t.account_uuid
"""
