"""Reference SQL (DuckDB dialect) for the override sheet and profile queries, over views
named after the input tables. Run time of the bundled configuration: 2019-07-01 03:00:00."""

from deskflow.functions.profiles import PROFILE_FIELDS

_NEW = """
new_req AS (
  SELECT s.uuid, s.name, s.parent_domain, s.decided_by FROM override_sheet s
  WHERE NOT EXISTS (SELECT 1 FROM org_overrides o WHERE o.company_uuid IS NOT DISTINCT FROM s.uuid)
),
gate AS (
  SELECT domain, payload,
         CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AS parsed,
         CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
              THEN COALESCE(json_type(payload, '$.metrics') = 'OBJECT'
                            AND json_exists(payload, '$.metrics.employees'), false)
              ELSE false END AS accepted,
         CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
                   AND json_type(payload, '$.id') = 'VARCHAR'
              THEN payload ->> '$.id' END AS company_id
  FROM company_profiles
),
enriched AS (
  SELECT n.uuid, n.name, n.parent_domain, n.decided_by, g.payload, COALESCE(g.accepted, false) AS accepted
  FROM new_req n
  LEFT JOIN gate g ON g.domain = lower(regexp_replace(n.parent_domain, '^\\s+|\\s+$', '', 'g'))
)
"""


def _cast(path: str, typ: str) -> str:
    jp = "$." + path
    if typ == "string":
        return f"payload ->> '{jp}'"
    if typ.startswith("array"):
        return f"from_json(json_extract(payload, '{jp}'), '[\"VARCHAR\"]')"
    sql_type = {"bigint": "BIGINT", "double": "DOUBLE", "boolean": "BOOLEAN"}[typ]
    return f"TRY_CAST(payload ->> '{jp}' AS {sql_type})"


_FLAT_COLS = ",\n       ".join(f"{_cast(p, t)} AS {c}" for c, p, t in PROFILE_FIELDS)

RECORDED_OVERRIDES_SQL = """
SELECT s.uuid, s.name, s.parent_domain, s.decided_by FROM override_sheet s
WHERE EXISTS (SELECT 1 FROM org_overrides o WHERE o.company_uuid IS NOT DISTINCT FROM s.uuid)
"""
NEW_OVERRIDES_SQL = "WITH " + _NEW + "SELECT * FROM new_req"
PROFILE_GATE_SQL = "WITH " + _NEW + "SELECT domain, parsed, accepted, company_id FROM gate"
ENRICH_BY_DOMAIN_SQL = "WITH " + _NEW + "SELECT * FROM enriched"
FLATTEN_PROFILES_SQL = "WITH " + _NEW + f"""
SELECT {_FLAT_COLS},
       NULL::VARCHAR AS tech, TIMESTAMP '2019-07-01 03:00:00' AS _run_at
FROM enriched WHERE accepted
"""
OVERRIDE_ENTRIES_SQL = "WITH " + _NEW + """
SELECT decided_by, payload ->> '$.id' AS organization_uuid, parent_domain, uuid AS company_uuid
FROM enriched WHERE accepted
"""
OVERRIDE_SYNC_SQL = "WITH " + _NEW + """
SELECT decided_by, organization_uuid, parent_domain, company_uuid FROM org_overrides
UNION ALL
SELECT decided_by, payload ->> '$.id', parent_domain, uuid FROM enriched WHERE accepted
"""
READ_OVERRIDE_SHEET_SQL = """
SELECT NULLIF(uuid, ''), NULLIF(name, ''), NULLIF(parent_domain, ''), NULLIF(decided_by, '')
FROM override_sheet
"""
# An account is mapped by the first run that finds accepted requests of it.
OVERRIDE_SYNC_DAYS_SQL = "WITH " + _NEW + """,
asked AS (
  SELECT DISTINCT ON (request_id) request_id, uuid, parent_domain, decided_by, payload,
         greatest(0, ceil((epoch(requested_at) + 1 - epoch(TIMESTAMP '2019-06-18 03:00:00')) / 86400)) AS run
  FROM override_requests
  JOIN gate ON domain = lower(regexp_replace(parent_domain, '^\\s+|\\s+$', '', 'g')) AND accepted
  WHERE requested_at < '2019-07-01 03:00:00' AND NOT EXISTS (FROM org_overrides WHERE company_uuid IS NOT DISTINCT FROM uuid)
)
SELECT decided_by, organization_uuid, parent_domain, company_uuid FROM org_overrides
UNION ALL
SELECT decided_by, payload ->> '$.id', parent_domain, uuid FROM asked QUALIFY run = min(run) OVER (PARTITION BY uuid)
"""
