"""Reference SQL (DuckDB dialect) for the month-close queries."""

from deskflow.plans.feed_sql import TRANSACTION_DEDUP_SQL
from deskflow.plans.report_sql import over

OCCUPANCY_ROLLFORWARD_SQL = over("""
SELECT month, region, sum(opening)::BIGINT AS opening_desks, sum(net)::BIGINT AS net_desks, (sum(opening) + sum(net))::BIGINT AS expected_desks,
       sum(closing)::BIGINT AS closing_desks, (sum(closing) - sum(opening) - sum(net))::BIGINT AS unexplained_desks
FROM (
  SELECT location_uuid, date_trunc('month', month)::DATE AS month, coalesce(desk_occ, 0) * (bom_or_eom = 'bom')::INTEGER AS opening, 0 AS net,
         coalesce(desk_occ, 0) * (bom_or_eom = 'eom')::INTEGER AS closing
  FROM occ_cap WHERE bom_or_eom IN ('bom', 'eom')
  UNION ALL
  SELECT location_uuid, date_trunc('month', date_reserved_local)::DATE, 0, desks_changed, 0 FROM transaction_dedup)
LEFT JOIN locations USING (location_uuid) GROUP BY month, region""", transaction_dedup=TRANSACTION_DEDUP_SQL)

SNAPSHOT_FREEZE_SQL = """
SELECT date_trunc('month', month)::DATE AS month, location_uuid, reservable_uuid, account_uuid, any_value(organization_uuid) AS organization_uuid,
       sum(desk_occ)::BIGINT AS real_capacity
FROM occ_cap LEFT JOIN accounts USING (account_uuid)
WHERE bom_or_eom = 'bom'
  AND date_trunc('month', month) > (SELECT date_trunc('month', max(month)) FROM (SELECT month FROM snapshot_desks UNION ALL SELECT month FROM snapshot_occupied))
GROUP BY 1, 2, 3, 4 HAVING sum(desk_occ) <> 0"""
