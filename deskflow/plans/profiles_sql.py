"""Reference SQL (DuckDB dialect) for queries over the landed company profiles."""

from deskflow.functions.profiles import HISTORY_COLUMNS
from deskflow.plans.enrichment_sql import FLATTEN_PROFILES_SQL

PROFILE_ALIAS_INDEX_SQL = """
WITH p AS (
  SELECT domain, payload ->> '$.id' AS company_id, payload
  FROM company_profiles
  WHERE json_valid(payload) AND json_type(payload) = 'OBJECT' AND json_type(payload, '$.id') = 'VARCHAR'
),
d AS (
  SELECT domain AS d, company_id, false AS is_alias FROM p
  UNION ALL
  SELECT a ->> '$' AS d, company_id, true FROM (
    SELECT company_id, unnest(CAST(json_extract(payload, '$.domainAliases') AS JSON[])) AS a
    FROM p WHERE json_type(payload, '$.domainAliases') = 'ARRAY') x
  WHERE json_type(a) = 'VARCHAR'
)
SELECT lower(regexp_replace(d, '^\\s+|\\s+$', '', 'g')) AS domain, company_id, bool_and(is_alias) AS is_alias
FROM d WHERE d IS NOT NULL AND lower(regexp_replace(d, '^\\s+|\\s+$', '', 'g')) <> ''
GROUP BY 1, 2
"""

_FIELDS = [c for c in HISTORY_COLUMNS if c not in ("tech", "_run_at")]
_flat = FLATTEN_PROFILES_SQL.strip()
_body_at = _flat.rindex("\nSELECT ")
PROFILE_FIELD_COVERAGE_SQL = (
    _flat[:_body_at] + ",\nflat AS (" + _flat[_body_at:] + ")\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS field, COUNT({c}) AS filled, COUNT({c}) / NULLIF(CAST(COUNT(*) AS DOUBLE), 0) AS share FROM flat"
        for c in _FIELDS
    )
)
