"""Reference SQL (DuckDB dialect) for the queries on how accounts stay and move, how locations fill and
what the report should expect."""

from deskflow.plans.report_sql import ACCOUNT_OCCUPANCY_SQL, PREFER_SNAPSHOT_SQL, REGIONAL_SCORECARD_SQL, over

ACCOUNT_SURVIVAL_SQL = over("""
SELECT region, k::INTEGER AS months_after, count(*) AS at_risk, count(*) FILTER (gone = k) AS lost,
       product(1 - count(*) FILTER (gone = k) / count(*)) OVER (PARTITION BY region ORDER BY k) AS survival
FROM (
  SELECT *, unnest(range(coalesce(gone, datediff('month', first, latest)) + 1)) AS k
  FROM (
    SELECT region, min(month) AS first, (SELECT max(month) FROM account_occupancy) AS latest,
           CASE WHEN date_trunc('month', max(month)) < date_trunc('month', (SELECT max(month) FROM account_occupancy))
                THEN datediff('month', min(month), max(month)) + 1 END AS gone
    FROM (SELECT region, account_uuid, month FROM account_occupancy WHERE desk_occ > 0
          UNION ALL SELECT '(All)', account_uuid, month FROM account_occupancy WHERE desk_occ > 0)
    WHERE account_uuid IS NOT NULL GROUP BY region, account_uuid))
GROUP BY region, k""", account_occupancy=ACCOUNT_OCCUPANCY_SQL)

# Desk by desk: the nth lost desk of an account moves to where its nth gained desk is.
_DESKS_SQL = over("""
SELECT account_uuid, region, date_trunc('month', month)::DATE AS month, sum(desk_occ)::BIGINT AS n
FROM account_occupancy WHERE account_uuid IS NOT NULL GROUP BY ALL""", account_occupancy=ACCOUNT_OCCUPANCY_SQL)
_MOVING_DESKS_SQL = over("""
SELECT account_uuid, month, region, up, row_number() OVER (PARTITION BY account_uuid, month, up ORDER BY region) AS place
FROM (
  SELECT account_uuid, region, month, sum(n) > 0 AS up, unnest(range(abs(sum(n))::BIGINT))
  FROM (FROM desks UNION ALL SELECT account_uuid, region, (month + INTERVAL 1 MONTH)::DATE, -n FROM desks)
  GROUP BY account_uuid, region, month)""", desks=_DESKS_SQL)
REGION_RELOCATIONS_SQL = over("""
SELECT month, a.region AS from_region, b.region AS to_region, count(DISTINCT account_uuid) AS accounts, count(*) AS moved_desks
FROM desk a JOIN desk b USING (account_uuid, month, place) WHERE NOT a.up AND b.up GROUP BY ALL""", desk=_MOVING_DESKS_SQL)

EXPECTED_LATE_SALES_SQL = """
WITH sales AS (
  SELECT region, date_trunc('month', date_reserved_local)::DATE AS month, desks_changed AS desks,
         datediff('month', date_reserved_local, TIMESTAMP '2019-06-01') AS age,
         CASE WHEN recorded_at < '2019-07-01' THEN greatest(0, datediff('month', date_reserved_local, recorded_at)) END AS delay
  FROM desk_transactions JOIN locations USING (location_uuid)
  WHERE NOT is_joint_venture AND action_type = 'Move In' AND date_reserved_local < '2019-07-01'
),
steps AS (SELECT unnest(range((SELECT max(age) FROM sales))) AS d),
growth AS (
  SELECT d, coalesce(sum(desks) FILTER (delay <= d + 1) / nullif(sum(desks) FILTER (delay <= d), 0), 1) AS g
  FROM steps LEFT JOIN sales ON age > d GROUP BY d
)
SELECT region, month, coalesce(sum(desks) FILTER (delay IS NOT NULL), 0)::BIGINT AS known_sales,
       coalesce(sum(desks) FILTER (delay IS NOT NULL), 0) * coalesce((SELECT product(g) FROM growth WHERE d >= age), 1) AS expected_sales,
       sum(desks)::BIGINT AS actual_sales
FROM sales GROUP BY region, month, age"""

UNUSUAL_SCORECARD_MONTHS_SQL = over("""
SELECT report_month, region, measure, value, usual, score, abs(score) > 5 AS unusual
FROM (
  SELECT *, CASE WHEN count(*) OVER series >= 24 THEN (value - usual) / nullif(median(abs(value - usual)) OVER series, 0) END AS score
  FROM (
    SELECT *, CASE WHEN count(*) OVER season >= 3 THEN median(value) OVER season END AS usual
    FROM (UNPIVOT (SELECT report_month, region, desk_occ_perc_bom, res_occ_perc_bom, occ_perc_to_target, sales_perc_to_goal, churn_perc, retention_perc
                   FROM regional_scorecard)
          ON COLUMNS(* EXCLUDE (report_month, region)) INTO NAME measure VALUE value)
    WINDOW season AS (PARTITION BY region, measure, month(report_month)))
  WINDOW series AS (PARTITION BY region, measure))""", regional_scorecard=REGIONAL_SCORECARD_SQL)

LOCATION_RAMP_UP_SQL = """
SELECT year(opened_month)::INTEGER AS opened_year, datediff('month', opened_month, month)::INTEGER AS months_open,
       count(DISTINCT location_uuid) AS locations, sum(capacity)::BIGINT AS desk_cap_bom, sum(desk_occ)::BIGINT AS desk_occ_bom,
       sum(desk_occ) / nullif(sum(capacity), 0) AS desk_occ_perc_bom
FROM occ_cap JOIN locations USING (location_uuid) WHERE bom_or_eom = 'bom' AND opened_month IS NOT NULL GROUP BY 1, 2"""

REGION_TARGET_HISTORY_SQL = over("""
SELECT month_start_date AS month, region_name AS region, members_target_amt AS occ_target, desk_occ_bom,
       desk_occ_bom / nullif(members_target_amt, 0) AS occ_perc_to_target
FROM occupancy_targets LEFT JOIN prefer_snapshot ON month = month_start_date AND region = region_name""", prefer_snapshot=PREFER_SNAPSHOT_SQL)

PERIOD_ACCOUNT_COUNTS_SQL = """
WITH live AS (
  SELECT date_trunc('month', month)::DATE AS month, region, account_uuid
  FROM occ_cap JOIN locations USING (location_uuid) WHERE bom_or_eom = 'bom' AND region <> 'India'
),
months AS (SELECT DISTINCT month FROM live)
SELECT a.month AS first_month, b.month AS last_month, r.region, count(DISTINCT account_uuid)::DOUBLE AS accounts
FROM months a JOIN months b ON a.month <= b.month
JOIN (FROM live UNION ALL SELECT month, '(All)', account_uuid FROM live) r ON r.month BETWEEN a.month AND b.month
GROUP BY ALL"""
