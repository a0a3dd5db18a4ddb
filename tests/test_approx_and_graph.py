"""Approximate queries against exact answers, and domain clusters against a brute-force
union-find."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from deskflow.operators import approximate
from deskflow.plans import analytics, enrichment, profiles, report


def test_approx_distinct_accounts_within_five_percent(spark, sf01, odd):
    for d in (sf01, odd):
        exact = {(r["month"], r["region"]): r["accounts_count"] for r in report.live_utilization(spark, d).collect()}
        approx = {(r["month"], r["region"]): r["approx_accounts"] for r in analytics.approx_distinct_accounts(spark, d).collect()}
        assert exact.keys() == approx.keys()
        for k, v in exact.items():
            assert (approx[k] == 0) if v == 0 else abs(approx[k] - v) <= 0.05 * v


def test_heavy_accounts_bounds(spark, sf01):
    tx = spark.read.parquet(f"{sf01}/desk_transactions.parquet")
    n = tx.count()
    exact = {r["account_uuid"]: r["count"] for r in tx.groupBy("account_uuid").count().collect()}
    got = {r["account_uuid"]: r["approx_rows"] for r in approximate.heavy_accounts(tx).collect()}
    for acct, c in exact.items():
        if c >= 0.01 * n:
            assert acct in got
        if c < 0.005 * n:
            assert acct not in got
    for acct, est in got.items():
        assert abs(est - exact[acct]) <= 0.001 * n


def test_employee_quantiles_rank_bounds(spark, sf01):
    got = {r["sector"]: r for r in profiles.approx_employee_quantiles(spark, sf01).collect()}
    gate = enrichment.profile_gate(spark, sf01).where("accepted").select("domain")
    docs = (spark.read.parquet(f"{sf01}/company_profiles.parquet").join(gate, "domain")
            .select(F.get_json_object("payload", "$.category.sector").alias("sector"),
                    F.get_json_object("payload", "$.metrics.employees").cast("double").alias("e"))
            .where("e IS NOT NULL").collect())
    groups = defaultdict(list)
    for r in docs:
        groups[r["sector"]].append(r["e"])
    assert set(groups) == set(got)
    for sector, values in groups.items():
        values.sort()
        n = len(values)
        row = got[sector]
        assert row["profiles"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == row[col]]
            assert any(abs(rk - target) <= max(1, 0.01 * n) for rk in ranks)


def _components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_company = defaultdict(list)
    for domain, company in pairs:
        find(domain)
        by_company[company].append(domain)
    for domains in by_company.values():
        for d in domains[1:]:
            a, b = find(domains[0]), find(d)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for d in list(parent):
        members[find(d)].append(d)
    return {d: (min(ms), len(ms)) for ms in members.values() for d in ms}


def test_domain_clusters_match_union_find(spark, sf01, odd):
    for d in (sf01, odd):
        pairs = [(r["domain"], r["company_id"]) for r in profiles.profile_alias_index(spark, d).collect()]
        want = _components(pairs)
        got = {r["domain"]: (r["cluster_domain"], r["cluster_size"]) for r in profiles.org_domain_clusters(spark, d).collect()}
        assert got == want


def test_domain_clusters_follow_long_chains(spark):
    # A chain of companies each sharing one domain with the next: d0-c0-d1-c1-...-d9.
    rows = [(f"d{i}", f"c{i}", False) for i in range(10)] + [(f"d{i + 1}", f"c{i}", True) for i in range(9)]
    index = spark.createDataFrame(rows, "domain string, company_id string, is_alias boolean")
    from deskflow.operators.profiles import domain_clusters
    got = {r["domain"]: (r["cluster_domain"], r["cluster_size"]) for r in domain_clusters(index, spark).collect()}
    assert got == {f"d{i}": ("d0", 10) for i in range(10)}


def test_field_coverage_counts_match_history(spark, sf01):
    hist = enrichment.flatten_profiles(spark, sf01)
    cov = {r["field"]: (r["filled"], r["share"]) for r in profiles.profile_field_coverage(spark, sf01).collect()}
    n = hist.count()
    assert len(cov) == 56
    counts = Counter()
    for row in hist.collect():
        for f in cov:
            counts[f] += row[f] is not None
    for f, (filled, share) in cov.items():
        assert filled == counts[f] and (share == filled / n if n else share is None)
