"""Help for rejected override requests: known companies near the typed domain or account name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskflow.functions.profiles import field, has_employees_key, normalize_domain, parse_payload, text_id


def accepted_profiles(profiles: DataFrame) -> DataFrame:
    """Domain, id, name and employees of the profiles that pass the gate. The name is null unless
    the document has a text there."""
    doc = F.col("_doc")
    name = field(doc, "name", "variant")
    return profiles.select("domain", parse_payload("payload").alias("_doc")).where(doc.isNotNull() & has_employees_key(doc)).select(
        "domain", text_id(doc).alias("company_id"),
        F.when(F.schema_of_variant(name) == F.lit("STRING"), F.variant_get(name, "$", "string")).alias("company_name"),
        field(doc, "metrics.employees", "bigint").alias("employees"))


def rejected_requests(requests: DataFrame, accepted: DataFrame) -> DataFrame:
    """Requests, each id once, whose domain has no accepted profile. ``requested_domain`` is the typed
    one in lower case without surrounding white space; it may be null or empty."""
    once = requests.dropDuplicates(["request_id"]).withColumn("requested_domain", normalize_domain("parent_domain"))
    return once.join(accepted.select(F.col("domain").alias("requested_domain")), "requested_domain", "left_anti")


def _one_left_out(text: Column) -> Column:
    """A text and all its forms with one character left out. Two texts that are one insertion,
    deletion or replacement apart have such a form in common."""
    shorter = F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))
    return F.array_distinct(F.array_append(F.when(text == "", F.array().cast("array<string>")).otherwise(shorter), text))


def domain_suggestions(rejected: DataFrame, accepted: DataFrame, alias_index: DataFrame) -> DataFrame:
    """Known domains at most one edit from each rejected domain; a leading ``www.`` doesn't count.

    Only domains that share a form with one character left out are compared, so the work grows with
    the domains and not with their pairs. ``requests`` counts the requests for the rejected domain.
    """
    wanted = rejected.where("requested_domain <> ''").groupBy("requested_domain").agg(F.count(F.lit(1)).alias("requests"))
    wanted = wanted.withColumn("bare", F.regexp_replace("requested_domain", r"^www\.", ""))
    companies = accepted.select("company_id").where("company_id IS NOT NULL").distinct()
    known = alias_index.join(companies, "company_id", "left_semi").select(F.col("domain").alias("suggested_domain"), "company_id")
    domains = known.select("suggested_domain").distinct()
    near = (
        wanted.withColumn("form", F.explode(_one_left_out(F.col("bare"))))
        .join(domains.withColumn("form", F.explode(_one_left_out(F.col("suggested_domain")))), "form")
        .withColumn("edits", F.levenshtein("bare", "suggested_domain"))
        .where("edits <= 1")
        .select("requested_domain", "suggested_domain", "edits", "requests").distinct()
    )
    return near.join(known, "suggested_domain").select("requested_domain", "suggested_domain", "company_id", "edits", "requests")


def name_words(name: Column) -> Column:
    """The distinct words of a name in sorted order: runs of letters and digits in lower case."""
    return F.array_sort(F.array_distinct(F.transform(F.regexp_extract_all(name, F.lit(r"([\p{L}\p{Nd}]+)")), F.lower)))


def name_matches(rejected: DataFrame, accepted: DataFrame, least: float = 0.5) -> DataFrame:
    """Companies whose name resembles the account name of a rejected request.

    Similarity is the weight of the words in both names over that of the words in either; a word
    weighs more the fewer company names hold it. Equal sets of words are compared once. With words
    in order of falling weight, similar names must share one of their first words, up to where the
    rest weighs less than ``least`` of the name; only names that do are compared.
    """
    asked = rejected.select("request_id", "name", name_words(F.col("name")).alias("words"))
    companies = accepted.where("company_name IS NOT NULL").select(
        "domain", "company_id", "company_name", name_words(F.col("company_name")).alias("company_words"))
    names = companies.select(F.count(F.lit(1))).scalar()
    held = companies.select(F.explode("company_words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("held"))

    def leading(sets: DataFrame) -> DataFrame:
        """Each distinct set of words with its weights, a row for each of its first words."""
        words = sets.distinct().select("words", F.explode("words").alias("word")).join(held, "word", "left")
        words = words.select("words", "word", F.log(1 + names / F.coalesce("held", F.lit(1))).alias("weight"))
        every = Window.partitionBy("words")
        onwards = every.orderBy(F.desc("weight"), "word").rowsBetween(Window.currentRow, Window.unboundedFollowing)
        words = words.select("words", "word", F.sum("weight").over(every).alias("total"), F.sum("weight").over(onwards).alias("rest"),
                             F.map_from_entries(F.collect_list(F.struct("word", "weight")).over(every)).alias("weights"))
        return words.where(F.col("rest") >= F.col("total") * least - 1e-9).select("words", "word", "total", "weights")

    ours = leading(asked.select("words"))
    theirs = leading(companies.select(F.col("company_words").alias("words"))).select(
        F.col("words").alias("company_words"), "word", F.col("total").alias("company_total"))
    both = F.aggregate(F.array_intersect("words", "company_words"), F.lit(0.0), lambda total, word: total + F.element_at("weights", word))
    pairs = ours.join(theirs, "word").select(
        "words", "company_words", (both / (F.col("total") + F.col("company_total") - both)).alias("similarity")).where(F.col("similarity") >= least)
    pairs = pairs.groupBy("words", "company_words").agg(F.max("similarity").alias("similarity"))
    return asked.join(pairs, "words").join(companies, "company_words").select("request_id", "name", "domain", "company_id", "company_name", "similarity")


def company_penetration(accepted: DataFrame, overrides: DataFrame, occupied: DataFrame) -> DataFrame:
    """Desks that the accounts mapped to each company occupy per month, against its employees.

    ``occupied`` holds one row per month and account. Overrides map accounts to company ids; repeated
    ones count once, and an account mapped to several companies counts in each.
    """
    companies = accepted.where("company_id IS NOT NULL").select("domain", "company_id", "employees")
    mapped = overrides.select(F.col("organization_uuid").alias("company_id"), F.col("company_uuid").alias("account_uuid")).distinct()
    per_company = mapped.join(occupied, "account_uuid").groupBy("month", "company_id").agg(
        F.count(F.lit(1)).alias("accounts"), F.sum("desk_occ").alias("desk_occ"))
    return per_company.join(companies, "company_id").select(
        "month", "domain", "company_id", "accounts", "desk_occ", "employees",
        F.try_divide(F.col("desk_occ").cast("double"), F.col("employees").cast("double")).alias("desks_per_employee"))
