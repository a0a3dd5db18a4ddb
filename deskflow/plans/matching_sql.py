"""Reference SQL (DuckDB dialect) for the queries on rejected requests and mapped companies. All pairs
are compared here, so it suits small tables only."""

_ACCEPTED = """
docs AS (SELECT domain, payload FROM company_profiles WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'),
accepted AS (
  SELECT domain, CASE json_type(payload, '$.id') WHEN 'VARCHAR' THEN payload ->> '$.id' END AS company_id,
         CASE json_type(payload, '$.name') WHEN 'VARCHAR' THEN payload ->> '$.name' END AS company_name,
         TRY_CAST(payload ->> '$.metrics.employees' AS BIGINT) AS employees
  FROM docs WHERE json_type(payload, '$.metrics') = 'OBJECT' AND json_exists(payload, '$.metrics.employees')
),
rejected AS (
  SELECT DISTINCT ON (request_id) request_id, name, lower(regexp_replace(parent_domain, '^\\s+|\\s+$', '', 'g')) AS requested
  FROM override_requests
  WHERE coalesce(lower(regexp_replace(parent_domain, '^\\s+|\\s+$', '', 'g')), '') NOT IN (SELECT domain FROM accepted)
)"""

DOMAIN_SUGGESTIONS_SQL = f"""
WITH {_ACCEPTED},
names AS (
  SELECT domain AS d, payload ->> '$.id' AS company_id FROM docs WHERE json_type(payload, '$.id') = 'VARCHAR'
  UNION ALL
  SELECT a ->> '$', company_id FROM (
    SELECT payload ->> '$.id' AS company_id, unnest(CAST(payload -> '$.domainAliases' AS JSON[])) AS a FROM docs
    WHERE json_type(payload, '$.id') = 'VARCHAR' AND json_type(payload, '$.domainAliases') = 'ARRAY')
  WHERE json_type(a) = 'VARCHAR'
),
known AS (
  SELECT DISTINCT lower(regexp_replace(d, '^\\s+|\\s+$', '', 'g')) AS suggested, company_id FROM names
  WHERE company_id IN (SELECT company_id FROM accepted)
)
SELECT requested, suggested, company_id, levenshtein(regexp_replace(requested, '^www\\.', ''), suggested)::INTEGER AS edits, requests
FROM (SELECT requested, count(*) AS requests FROM rejected WHERE requested <> '' GROUP BY ALL), known
WHERE suggested <> '' AND levenshtein(regexp_replace(requested, '^www\\.', ''), suggested) <= 1"""

COMPANY_PENETRATION_SQL = f"""
WITH {_ACCEPTED}
SELECT date_trunc('month', month)::DATE AS month, domain, company_id, count(DISTINCT account_uuid) AS accounts,
       sum(desk_occ)::BIGINT AS desk_occ, any_value(employees) AS employees, sum(desk_occ) / nullif(any_value(employees), 0) AS desks_per_employee
FROM accepted
JOIN (SELECT DISTINCT organization_uuid AS company_id, company_uuid AS account_uuid FROM org_overrides) USING (company_id)
JOIN occ_cap USING (account_uuid)
WHERE bom_or_eom = 'bom' AND occ_cap.desk_occ > 0
GROUP BY 1, 2, 3"""
