"""Override sheet and profile queries against their reference SQL."""

from __future__ import annotations

import pytest

from deskflow.plans import enrichment, enrichment_sql
from tests.compare import assert_same_bag, duck_rows, spark_rows

CASES = [
    ("recorded_overrides", enrichment_sql.RECORDED_OVERRIDES_SQL),
    ("new_overrides", enrichment_sql.NEW_OVERRIDES_SQL),
    ("profile_gate", enrichment_sql.PROFILE_GATE_SQL),
    ("enrich_by_domain", enrichment_sql.ENRICH_BY_DOMAIN_SQL),
    ("flatten_profiles", enrichment_sql.FLATTEN_PROFILES_SQL),
    ("override_entries", enrichment_sql.OVERRIDE_ENTRIES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_sf001(spark, sf01, duck01, name, sql):
    assert_same_bag(spark_rows(getattr(enrichment, name)(spark, sf01)), duck_rows(duck01, sql), name)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_odd(spark, odd, duck_odd, name, sql):
    assert_same_bag(spark_rows(getattr(enrichment, name)(spark, odd)), duck_rows(duck_odd, sql), name)
