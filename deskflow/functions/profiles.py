"""Company profile documents: validity gate and the history field map."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# History columns of a company profile: (column, JSON path, type), in output order.
# 'tech' (always NULL) and '_run_at' (the run time) follow them.
PROFILE_FIELDS: tuple[tuple[str, str, str], ...] = (
    ("company_id", "id", "string"),
    ("name", "name", "string"),
    ("legal_name", "legalName", "string"),
    ("domain", "domain", "string"),
    ("domain_aliases", "domainAliases", "array<string>"),
    ("site_title", "site.title", "string"),
    ("site_h1", "site.h1", "string"),
    ("site_meta_description", "site.metaDescription", "string"),
    ("site_meta_author", "site.metaAuthor", "string"),
    ("site_phone_numbers", "site.phoneNumbers", "array<string>"),
    ("site_email_addresses", "site.emailAddresses", "array<string>"),
    ("sector", "category.sector", "string"),
    ("industry_group", "category.industryGroup", "string"),
    ("industry", "category.industry", "string"),
    ("sub_industry", "category.subIndustry", "string"),
    ("tags", "tags", "array<string>"),
    ("description", "description", "string"),
    ("founded_year", "foundedYear", "bigint"),
    ("location", "location", "string"),
    ("time_zone", "timeZone", "string"),
    ("utc_offset", "utcOffset", "double"),
    ("street_number", "geo.streetNumber", "string"),
    ("street_name", "geo.streetName", "string"),
    ("sub_premise", "geo.subPremise", "string"),
    ("city", "geo.city", "string"),
    ("postal_code", "geo.postalCode", "string"),
    ("state", "geo.state", "string"),
    ("state_code", "geo.stateCode", "string"),
    ("country", "geo.country", "string"),
    ("country_code", "geo.countryCode", "string"),
    ("latitude", "geo.lat", "double"),
    ("longitude", "geo.lng", "double"),
    ("logo", "logo", "string"),
    ("facebook_handle", "facebook.handle", "string"),
    ("linkedin_handle", "linkedin.handle", "string"),
    ("twitter_handle", "twitter.handle", "string"),
    ("twitter_id", "twitter.id", "string"),
    ("twitter_bio", "twitter.bio", "string"),
    ("twitter_followers", "twitter.followers", "bigint"),
    ("twitter_following", "twitter.following", "bigint"),
    ("twitter_location", "twitter.location", "string"),
    ("twitter_site", "twitter.site", "string"),
    ("twitter_avatar", "twitter.avatar", "string"),
    ("crunchbase_handle", "crunchbase.handle", "string"),
    ("email_provider", "emailProvider", "boolean"),
    ("type", "type", "string"),
    ("ticker", "ticker", "string"),
    ("phone", "phone", "string"),
    ("indexed_at", "indexedAt", "string"),
    ("alexa_us_rank", "metrics.alexaUsRank", "bigint"),
    ("alexa_global_rank", "metrics.alexaGlobalRank", "bigint"),
    ("employees", "metrics.employees", "bigint"),
    ("employee_range", "metrics.employeesRange", "string"),
    ("market_cap", "metrics.marketCap", "bigint"),
    ("raised", "metrics.raised", "bigint"),
    ("annual_revenue", "metrics.annualRevenue", "bigint"),
)

HISTORY_COLUMNS = tuple(c for c, _, _ in PROFILE_FIELDS) + ("tech", "_run_at")


def parse_payload(payload: Column | str) -> Column:
    """The payload as a variant, or NULL when it is not a single well-formed JSON object.

    The parser stops after the first value, so the payload must also parse as the only item of
    an array and as the only member of an object, which text after that value breaks."""
    p = F.col(payload) if isinstance(payload, str) else payload
    alone = F.try_parse_json(F.concat(F.lit("["), p, F.lit("]"))).isNotNull() & F.try_parse_json(
        F.concat(F.lit('{"v":'), p, F.lit("}"))).isNotNull()
    return F.when(p.rlike(r"^\s*\{") & alone, F.try_parse_json(p))


def field(doc: Column, path: str, typ: str) -> Column:
    """A typed field of a parsed document; a missing key, a null parent or a value of
    another shape gives NULL."""
    return F.try_variant_get(doc, f"$.{path}", typ)


def has_employees_key(doc: Column) -> Column:
    """True when ``metrics`` is an object holding an ``employees`` key, whatever its value
    (a JSON null passes; a missing, null, text or empty ``metrics`` fails)."""
    return F.coalesce(field(doc, "metrics.employees", "variant").isNotNull(), F.lit(False))


def text_id(doc: Column) -> Column:
    """The top-level ``id`` when it is a JSON string, else NULL."""
    raw = field(doc, "id", "variant")
    return F.when(F.schema_of_variant(raw) == F.lit("STRING"), F.variant_get(raw, "$", "string"))


def normalize_domain(domain: Column | str) -> Column:
    """A typed domain trimmed of surrounding white space and lower-cased; nothing else
    (a 'www.' prefix stays)."""
    d = F.col(domain) if isinstance(domain, str) else domain
    return F.lower(F.regexp_replace(d, r"^\s+|\s+$", ""))
