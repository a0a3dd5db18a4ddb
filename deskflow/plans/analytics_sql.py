"""Reference SQL (DuckDB dialect) for the drill-down, trend and cohort queries, with the
bundled configuration ('India' excluded, sales window 2018-07-01 to 2019-07-01)."""

from deskflow.plans import report_sql
from deskflow.plans.report_sql import over

_ORD = "(year({m}) * 12 + month({m}))"
_ACTIVE = """
active AS (
  SELECT DISTINCT account_uuid, CAST(date_trunc('month', month) AS DATE) AS month
  FROM occ_cap WHERE bom_or_eom = 'bom' AND account_uuid IS NOT NULL AND desk_occ > 0
)"""

LOCATION_UTILIZATION_SQL = """
SELECT CAST(date_trunc('month', oc.month) AS DATE) AS month, oc.location_uuid, l.region,
       CAST(SUM(oc.capacity) AS BIGINT) AS desk_cap_bom, CAST(SUM(oc.desk_occ) AS BIGINT) AS desk_occ_bom,
       SUM(oc.desk_occ) / NULLIF(CAST(SUM(oc.capacity) AS DOUBLE), 0) AS desk_occ_perc_bom,
       COUNT(DISTINCT oc.reservable_uuid) AS reservables,
       COUNT(DISTINCT CASE WHEN oc.desk_occ > 0 THEN oc.reservable_uuid END) AS occupied_reservables
FROM occ_cap oc JOIN locations l ON l.location_uuid = oc.location_uuid
WHERE oc.bom_or_eom = 'bom'
GROUP BY 1, 2, 3
"""

REGION_OCCUPANCY_TREND_SQL = over("""
SELECT a.month, a.region, a.desk_occ_bom, p.desk_occ_bom AS prev_desk_occ_bom,
       a.desk_occ_bom - p.desk_occ_bom AS change,
       (a.desk_occ_bom - p.desk_occ_bom) / NULLIF(CAST(p.desk_occ_bom AS DOUBLE), 0) AS change_perc
FROM live_utilization a
LEFT JOIN live_utilization p ON p.region = a.region AND CAST(p.month + INTERVAL 1 MONTH AS DATE) = a.month
""", live_utilization=report_sql.LIVE_UTILIZATION_SQL)

TRAILING_SALES_BY_REGION_SQL = over(f"""
, t AS (SELECT region, month, CAST(SUM(new_sales) + SUM(upgrades) AS BIGINT) AS total_desk_sales
        FROM account_sales_by_region WHERE region IS NOT NULL GROUP BY 1, 2)
SELECT region, month, total_desk_sales,
       CAST(SUM(total_desk_sales) OVER w AS BIGINT) AS trailing_12m_sales,
       CAST(COUNT(*) OVER w AS INTEGER) AS months_present
FROM t
WINDOW w AS (PARTITION BY region ORDER BY {_ORD.format(m='month')} RANGE BETWEEN 11 PRECEDING AND CURRENT ROW)
""", account_sales_by_region=report_sql.ACCOUNT_SALES_BY_REGION_SQL)

SALES_GOAL_ATTAINMENT_YTD_SQL = over("""
, r AS (SELECT * FROM regional_sales WHERE region IS NOT NULL AND month IS NOT NULL),
y AS (SELECT region, month,
             CAST(SUM(total_desk_sales) OVER w AS BIGINT) AS ytd_sales, SUM(sales_goal) OVER w AS ytd_goal
      FROM r WINDOW w AS (PARTITION BY region, year(month) ORDER BY month
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT region, month, ytd_sales, ytd_goal, ytd_sales / NULLIF(ytd_goal, 0) AS ytd_perc_to_goal FROM y
""", regional_sales=report_sql.REGIONAL_SALES_SQL)

TOP_ACCOUNTS_BY_REGION_SQL = over("""
SELECT month, region, CAST(rank AS INTEGER) AS rank, account_uuid, desk_occ FROM (
  SELECT month, region, account_uuid, desk_occ,
         row_number() OVER (PARTITION BY month, region ORDER BY desk_occ DESC, account_uuid COLLATE "C" ASC) AS rank
  FROM account_occupancy WHERE account_uuid IS NOT NULL AND desk_occ > 0
) WHERE rank <= 10
""", account_occupancy=report_sql.ACCOUNT_OCCUPANCY_SQL)

ACCOUNT_TENURE_SQL = f"WITH {_ACTIVE}" + f"""
SELECT account_uuid, MIN(month) AS first_month, MAX(month) AS last_month,
       CAST(COUNT(*) AS INTEGER) AS active_months,
       CAST(MAX({_ORD.format(m='month')}) - MIN({_ORD.format(m='month')}) + 1 - COUNT(*) AS INTEGER) AS gap_months
FROM active GROUP BY account_uuid
"""

ACCOUNT_OCCUPANCY_STREAKS_SQL = f"WITH {_ACTIVE}" + f"""
SELECT account_uuid, MIN(month) AS streak_start, MAX(month) AS streak_end, CAST(COUNT(*) AS INTEGER) AS months
FROM (SELECT account_uuid, month,
             {_ORD.format(m='month')} - row_number() OVER (PARTITION BY account_uuid ORDER BY month) AS island
      FROM active)
GROUP BY account_uuid, island
"""

ACCOUNT_RETENTION_COHORTS_SQL = f"WITH {_ACTIVE}" + f""",
first AS (SELECT account_uuid, MIN(month) AS cohort_month FROM active GROUP BY 1),
sizes AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM first GROUP BY 1),
last AS (SELECT MAX(CAST(date_trunc('month', month) AS DATE)) AS m FROM occ_cap WHERE bom_or_eom = 'bom'),
grid AS (SELECT s.cohort_month, s.cohort_size, k.k AS months_after
         FROM sizes s, range(0, 13) k(k), last
         WHERE CAST(s.cohort_month + k.k * INTERVAL 1 MONTH AS DATE) <= last.m),
ret AS (SELECT f.cohort_month, {_ORD.format(m='a.month')} - {_ORD.format(m='f.cohort_month')} AS k, COUNT(*) AS n
        FROM active a JOIN first f USING (account_uuid) GROUP BY 1, 2)
SELECT g.cohort_month, CAST(g.months_after AS INTEGER) AS months_after, g.cohort_size,
       CAST(COALESCE(r.n, 0) AS BIGINT) AS retained_accounts,
       COALESCE(r.n, 0) / CAST(g.cohort_size AS DOUBLE) AS retained_share
FROM grid g LEFT JOIN ret r ON r.cohort_month = g.cohort_month AND r.k = g.months_after
"""

ORGANIZATION_OCCUPANCY_SQL = """
SELECT CAST(date_trunc('month', oc.month) AS DATE) AS month, a.organization_uuid,
       CAST(SUM(oc.desk_occ) AS BIGINT) AS desk_occ,
       COUNT(DISTINCT CASE WHEN oc.desk_occ > 0 THEN oc.account_uuid END) AS accounts_count
FROM occ_cap oc JOIN locations l ON l.location_uuid = oc.location_uuid
LEFT JOIN accounts a ON a.account_uuid = oc.account_uuid
WHERE oc.bom_or_eom = 'bom' AND l.region IS NOT NULL AND l.region NOT IN ('India')
GROUP BY 1, 2
"""

HOT_DESK_SHARE_SQL = """
SELECT CAST(date_trunc('month', oc.month) AS DATE) AS month, l.region,
       CAST(SUM(COALESCE(capacity, 0) - COALESCE(non_hotdesk_capacity, 0)) AS BIGINT) AS hot_desk_capacity,
       CAST(SUM(COALESCE(desk_occ, 0) - COALESCE(non_hotdesk_occ, 0)) AS BIGINT) AS hot_desk_occupied,
       SUM(COALESCE(capacity, 0) - COALESCE(non_hotdesk_capacity, 0)) / NULLIF(CAST(SUM(capacity) AS DOUBLE), 0) AS hot_desk_share
FROM occ_cap oc JOIN locations l ON l.location_uuid = oc.location_uuid
WHERE oc.bom_or_eom = 'bom' AND l.region IS NOT NULL AND l.region NOT IN ('India')
GROUP BY 1, 2
"""

NET_DESK_CHANGE_SQL = """
SELECT CAST(date_trunc('month', t.date_reserved_local) AS DATE) AS month, l.region,
       CAST(SUM(CASE WHEN action_type = 'Move In' THEN desks_changed ELSE 0 END) AS BIGINT) AS move_in_desks,
       CAST(SUM(CASE WHEN action_type = 'Move Out' THEN desks_changed ELSE 0 END) AS BIGINT) AS move_out_desks,
       CAST(SUM(CASE WHEN action_type = 'Transfer' THEN desks_changed ELSE 0 END) AS BIGINT) AS transfer_desks,
       CAST(SUM(desks_changed) AS BIGINT) AS net_desks
FROM desk_transactions t LEFT JOIN locations l ON l.location_uuid = t.location_uuid
GROUP BY 1, 2
"""

VACANCY_BY_LOCATION_SQL = """
WITH b AS (SELECT *, CAST(date_trunc('month', month) AS DATE) AS m FROM occ_cap WHERE bom_or_eom = 'bom'),
r AS (SELECT b.location_uuid, l.region, b.reservable_uuid, SUM(b.desk_occ) AS occ, SUM(b.capacity - b.desk_occ) AS vac
      FROM b JOIN locations l ON l.location_uuid = b.location_uuid
      WHERE b.m = (SELECT MAX(m) FROM b) GROUP BY 1, 2, 3)
SELECT location_uuid, region, COUNT(DISTINCT reservable_uuid) AS reservables,
       COUNT(DISTINCT CASE WHEN occ = 0 THEN reservable_uuid END) AS vacant_reservables,
       CAST(SUM(vac) AS BIGINT) AS vacant_desks
FROM r GROUP BY 1, 2
"""

SALES_BY_LOCATION_SQL = """
WITH a AS (
  SELECT CAST(date_trunc('month', v.date_reserved_local) AS DATE) AS month, v.location_uuid, v.account_uuid, v.account_name,
         SUM(CASE WHEN v.action_type = 'Move In' THEN v.desks_changed ELSE 0 END) AS new_sales,
         CASE WHEN SUM(CASE WHEN v.transfer_type IS NOT NULL THEN v.desks_changed ELSE 0 END) > 0
              THEN SUM(CASE WHEN v.transfer_type IS NOT NULL THEN v.desks_changed ELSE 0 END) ELSE 0 END AS upgrades
  FROM desk_transactions v JOIN locations t ON t.location_uuid = v.location_uuid
  WHERE NOT t.is_joint_venture GROUP BY 1, 2, 3, 4)
SELECT a.month, a.location_uuid, l.region, CAST(SUM(new_sales) AS BIGINT) AS new_sales,
       CAST(SUM(upgrades) AS BIGINT) AS upgrades, CAST(SUM(new_sales) + SUM(upgrades) AS BIGINT) AS total_desk_sales
FROM a JOIN locations l ON l.location_uuid = a.location_uuid
GROUP BY 1, 2, 3
"""

ACCOUNT_SALES_RANK_SQL = over("""
SELECT CAST(row_number() OVER (ORDER BY new_sales DESC, account_uuid COLLATE "C") AS INTEGER) AS rank,
       account_uuid, new_sales, upgrades
FROM (SELECT account_uuid, CAST(SUM(new_sales) AS BIGINT) AS new_sales, CAST(SUM(upgrades) AS BIGINT) AS upgrades
      FROM account_sales_global WHERE month >= DATE '2018-07-01' AND month < DATE '2019-07-01'
      GROUP BY 1)
ORDER BY new_sales DESC, account_uuid COLLATE "C" LIMIT 100
""", account_sales_global=report_sql.ACCOUNT_SALES_GLOBAL_SQL)

RETENTION_DECOMPOSITION_SQL = over("""
, cur AS (SELECT month, account_uuid, region, desk_occ FROM account_occupancy WHERE account_uuid IS NOT NULL),
pairs AS (
  SELECT COALESCE(a.month, CAST(b.month - INTERVAL 1 MONTH AS DATE)) AS month,
         COALESCE(a.region, b.region) AS region,
         COALESCE(a.desk_occ, 0) AS a, COALESCE(b.desk_occ, 0) AS b
  FROM cur a FULL OUTER JOIN cur b
    ON b.month = CAST(a.month + INTERVAL 1 MONTH AS DATE) AND b.account_uuid = a.account_uuid AND b.region = a.region
)
SELECT month, region,
       CAST(SUM(a) AS BIGINT) AS start_desks,
       CAST(SUM(CASE WHEN a > 0 AND b > 0 THEN least(a, b) ELSE 0 END) AS BIGINT) AS kept_desks,
       CAST(SUM(CASE WHEN a > 0 AND b > 0 AND b > a THEN b - a ELSE 0 END) AS BIGINT) AS expansion_desks,
       CAST(SUM(CASE WHEN a > 0 AND b > 0 AND a > b THEN a - b ELSE 0 END) AS BIGINT) AS contraction_desks,
       CAST(SUM(CASE WHEN b <= 0 THEN a ELSE 0 END) AS BIGINT) AS lost_desks,
       CAST(SUM(CASE WHEN a <= 0 THEN b ELSE 0 END) AS BIGINT) AS new_desks,
       CAST(SUM(b) AS BIGINT) AS end_desks
FROM pairs
WHERE month IN (SELECT CAST(month - INTERVAL 1 MONTH AS DATE) FROM cur)
GROUP BY 1, 2
""", account_occupancy=report_sql.ACCOUNT_OCCUPANCY_SQL)

LOCATION_CHURN_SQL = """
WITH c AS (
  SELECT CAST(date_trunc('month', month) AS DATE) AS month, location_uuid, SUM(real_capacity) AS desk_churn
  FROM churn_events WHERE location_uuid IN (SELECT location_uuid FROM locations) GROUP BY 1, 2
),
o AS (
  SELECT CAST(date_trunc('month', month) AS DATE) AS month, location_uuid, SUM(desk_occ) AS desk_occ_bom
  FROM occ_cap WHERE bom_or_eom = 'bom' GROUP BY 1, 2
)
SELECT c.month, c.location_uuid, l.region, CAST(c.desk_churn AS BIGINT) AS desk_churn,
       CAST(o.desk_occ_bom AS BIGINT) AS desk_occ_bom,
       c.desk_churn / NULLIF(CAST(o.desk_occ_bom AS DOUBLE), 0) AS churn_perc
FROM c LEFT JOIN o ON o.month = c.month AND o.location_uuid = c.location_uuid
LEFT JOIN locations l ON l.location_uuid = c.location_uuid
"""

ORGANIZATION_SALES_SQL = over("""
SELECT s.month, a.organization_uuid, CAST(SUM(s.new_sales) AS BIGINT) AS new_sales,
       CAST(SUM(s.upgrades) AS BIGINT) AS upgrades, CAST(SUM(s.new_sales) + SUM(s.upgrades) AS BIGINT) AS total_desk_sales,
       COUNT(DISTINCT s.account_uuid) AS accounts
FROM account_sales_global s LEFT JOIN accounts a ON a.account_uuid = s.account_uuid
GROUP BY 1, 2
""", account_sales_global=report_sql.ACCOUNT_SALES_GLOBAL_SQL)

JV_SALES_SHARE_SQL = """
WITH f AS (
  SELECT month, account_uuid, account_name, region, is_joint_venture,
         CASE WHEN SUM(CASE WHEN transfer_type IS NOT NULL THEN desks_changed ELSE 0 END) > 0
              THEN SUM(CASE WHEN transfer_type IS NOT NULL THEN desks_changed ELSE 0 END) ELSE 0 END
         + SUM(CASE WHEN action_type = 'Move In' THEN desks_changed ELSE 0 END) AS total
  FROM (SELECT *, CAST(date_trunc('month', date_reserved_local) AS DATE) AS month
        FROM desk_transactions JOIN locations USING (location_uuid))
  WHERE region IS NOT NULL AND is_joint_venture IS NOT NULL
  GROUP BY 1, 2, 3, 4, 5
)
SELECT month, region,
       CAST(SUM(CASE WHEN is_joint_venture THEN total ELSE 0 END) AS BIGINT) AS jv_desk_sales,
       CAST(SUM(CASE WHEN NOT is_joint_venture THEN total ELSE 0 END) AS BIGINT) AS other_desk_sales,
       SUM(CASE WHEN is_joint_venture THEN total ELSE 0 END) / NULLIF(CAST(SUM(total) AS DOUBLE), 0) AS jv_share
FROM f GROUP BY 1, 2
"""
