"""Reference SQL (DuckDB dialect) for the transaction feed queries. Restatement cutoff of
the bundled configuration: 2019-01-01 00:00:00."""

TRANSACTION_DEDUP_SQL = """
SELECT transaction_id, date_reserved_local, account_uuid, account_name, location_uuid, action_type,
       transfer_type, desks_changed, recorded_at
FROM desk_transactions
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY recorded_at DESC) = 1
"""

LATE_TRANSACTIONS_SQL = """
SELECT CAST(date_trunc('month', date_reserved_local) AS DATE) AS month, COUNT(*) AS late_rows,
       CAST(SUM(desks_changed) AS BIGINT) AS late_net_desks,
       CAST(MAX(trunc((epoch(recorded_at) - epoch(date_reserved_local)) / 86400)) AS INTEGER) AS max_delay_days
FROM desk_transactions
WHERE date_trunc('month', recorded_at) > date_trunc('month', date_reserved_local)
GROUP BY 1
"""


def _sales(cond: str) -> str:
    return f"""
  SELECT t.region, CAST(date_trunc('month', v.date_reserved_local) AS DATE) AS month, v.account_uuid, v.account_name,
         SUM(CASE WHEN v.action_type = 'Move In' THEN v.desks_changed ELSE 0 END) AS new_sales,
         CASE WHEN SUM(CASE WHEN v.transfer_type IS NOT NULL THEN v.desks_changed ELSE 0 END) > 0
              THEN SUM(CASE WHEN v.transfer_type IS NOT NULL THEN v.desks_changed ELSE 0 END) ELSE 0 END AS upgrades
  FROM desk_transactions v LEFT JOIN locations t ON t.location_uuid = v.location_uuid
  WHERE NOT t.is_joint_venture {cond}
  GROUP BY 1, 2, 3, 4"""


SALES_RESTATEMENT_SQL = f"""
WITH b AS (SELECT region, month, SUM(new_sales) AS n, SUM(upgrades) AS u FROM ({_sales("AND v.recorded_at < TIMESTAMP '2019-01-01 00:00:00'")}) GROUP BY 1, 2),
a AS (SELECT region, month, SUM(new_sales) AS n, SUM(upgrades) AS u FROM ({_sales("")}) GROUP BY 1, 2)
SELECT COALESCE(a.region, b.region) AS region, COALESCE(a.month, b.month) AS month,
       CAST(COALESCE(b.n, 0) AS BIGINT) AS new_sales_before, CAST(COALESCE(a.n, 0) AS BIGINT) AS new_sales_after,
       CAST(COALESCE(b.u, 0) AS BIGINT) AS upgrades_before, CAST(COALESCE(a.u, 0) AS BIGINT) AS upgrades_after
FROM a FULL OUTER JOIN b ON a.region IS NOT DISTINCT FROM b.region AND a.month = b.month
WHERE COALESCE(b.n, 0) <> COALESCE(a.n, 0) OR COALESCE(b.u, 0) <> COALESCE(a.u, 0)
"""
