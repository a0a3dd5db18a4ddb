"""Views over the landed company profiles: the domain lookup, domain clusters, sector size
distribution and field coverage of the profile history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskflow.functions.profiles import field, has_employees_key, parse_payload, text_id
from deskflow.operators.components import connected_components
from deskflow.sources.sinks import checkpoint


def profile_alias_index(profiles: DataFrame) -> DataFrame:
    """Every domain and domain alias of a parsed profile with a text id, trimmed and
    lower-cased, mapped to the company id. ``is_alias`` is false when the domain is the
    landed domain of some profile of that company."""
    doc = parse_payload("payload")
    aliases = F.filter(field(F.col("_doc"), "domainAliases", "array<variant>"),
                       lambda x: F.schema_of_variant(x) == F.lit("STRING"))
    base = profiles.select("domain", doc.alias("_doc")).select(
        "domain", text_id(F.col("_doc")).alias("company_id"),
        F.transform(aliases, lambda x: F.variant_get(x, "$", "string")).alias("_aliases"),
    ).where(F.col("company_id").isNotNull())
    own = base.select(F.col("domain").alias("_d"), "company_id", F.lit(False).alias("_alias"))
    listed = base.select(F.explode("_aliases").alias("_d"), "company_id", F.lit(True).alias("_alias"))
    norm = F.lower(F.regexp_replace(F.col("_d"), r"^\s+|\s+$", ""))
    return (
        own.unionByName(listed)
        .select(norm.alias("domain"), "company_id", "_alias")
        .where(F.col("domain").isNotNull() & (F.col("domain") != F.lit("")))
        .groupBy("domain", "company_id")
        .agg(F.min("_alias").alias("is_alias"))
    )


def domain_clusters(alias_index: DataFrame, spark: SparkSession) -> DataFrame:
    """Connected components of domains linked through shared company ids, named by their first
    domain. Each company links its domains to the first of them, so a company with many domains
    adds one link for each."""
    edges = checkpoint(alias_index.select("domain", "company_id").distinct())
    first = edges.groupBy("company_id").agg(F.min("domain").alias("first_domain"))
    groups = connected_components(edges.join(first, "company_id"), "domain", "first_domain")
    labels = edges.select("domain").distinct().join(groups, F.col("domain") == F.col("node"), "left")
    labels = labels.select("domain", F.coalesce("component", "domain").alias("cluster_domain"))
    sizes = labels.groupBy("cluster_domain").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "cluster_domain").select("domain", "cluster_domain", "cluster_size")


def employee_quantiles(profiles: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of employees per sector among accepted
    profiles whose employee count is a number. ``accuracy`` bounds the rank error at
    1/accuracy of the group size."""
    doc = F.col("_doc")
    emp = field(doc, "metrics.employees", "variant")
    numeric = ~F.schema_of_variant(emp).isin("STRING", "BOOLEAN", "VOID") & ~F.schema_of_variant(emp).startswith(
        "OBJECT") & ~F.schema_of_variant(emp).startswith("ARRAY")
    rows = profiles.select(parse_payload("payload").alias("_doc")).where(
        doc.isNotNull() & has_employees_key(doc) & emp.isNotNull() & numeric
    ).select(
        field(doc, "category.sector", "string").alias("sector"),
        F.variant_get(emp, "$", "double").alias("employees"),
    )
    q = F.percentile_approx("employees", [0.5, 0.9], accuracy)
    return rows.groupBy("sector").agg(F.count(F.lit(1)).alias("profiles"), q.alias("_q")).select(
        "sector", "profiles", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def field_coverage(history: DataFrame, fields: list[str]) -> DataFrame:
    """Rows filling each field (non-NULL; an empty list counts) and their share, in one
    pass over the history."""
    agg = history.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(f)).alias(f) for f in fields])
    stacked = agg.unpivot("_rows", fields, "field", "filled")
    return stacked.select("field", F.col("filled").cast("bigint").alias("filled"),
                          ratio_or_null("filled", "_rows").alias("share"))


def ratio_or_null(num: str, den: str):
    return F.try_divide(F.col(num).cast("double"), F.col(den).cast("double"))
