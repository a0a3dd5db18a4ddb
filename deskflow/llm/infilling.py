"""Fill-in-the-middle examples: texts cut into prefix, middle and suffix and put in another order.

A text is a row of units: words of ASCII letters, and single characters between them. Cuts fall
between units, never inside a word. Regular expressions do all of the work: one counts the units,
and one with counted quantifiers, made for each row, matches the whole text and captures its three
parts. Its quantifiers are possessive, so that matching never steps back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskflow.llm.rows import read

UNIT = "(?:[A-Za-z]++|[^A-Za-z])"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PER_BLOCK = 256


def units(text: Column) -> Column:
    """Number of units in a text. All but the last few are counted in blocks, since counting makes a
    list of all matches."""
    blocks = F.regexp_extract_all(text, F.lit(f"{UNIT}{{1,{PER_BLOCK}}}+"), F.lit(0))
    counted = F.transform(F.array(blocks), lambda b: PER_BLOCK * (F.size(b) - 1) + F.regexp_count(F.try_element_at(b, F.lit(-1)), F.lit(UNIT)))
    return F.coalesce(counted[0], F.lit(0)).cast("long")


def fill_in_middle(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1,
                   percent: int = 90, suffix_first_percent: int = 20) -> DataFrame:
    """Add ``n`` (units), ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` to each row.

    ``form`` is ``plain`` (``output`` is the text), ``psm`` (prefix, suffix, middle) or ``spm``
    (suffix, prefix, middle), with a mark before each part. ``percent`` of the texts are cut, of
    which ``suffix_first_percent`` are ``spm``. Form and cuts follow from ``seed`` and the id alone,
    so repeated ids are cut alike. Texts that are empty or hold a mark stay plain; null texts count
    as empty and null ids as empty text. The two lengths are null for plain texts. Columns of the
    new names are replaced.
    """
    digits = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    h = [F.conv(F.substring(digits, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    text = F.coalesce(F.col(text_col), F.lit(""))
    cut = documents.withColumn("n", units(text))
    a, b = h[0] % (F.col("n") + 1), h[1] % (F.col("n") + 1)
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    form = F.when((text == "") | marked | (h[2] % 100 >= percent), "plain").when(h[3] % 100 < suffix_first_percent, "spm").otherwise("psm")
    pattern = F.format_string(f"(?s)\\A({UNIT}{{%d}}+)({UNIT}{{%d}}+)(.*+)\\z", F.least(a, b), F.greatest(a, b) - F.least(a, b))
    order = F.when(F.col("form") == "psm", f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2").otherwise(f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2")
    out = cut.withColumn("form", form)
    out = out.withColumn("output", F.when(F.col("form") == "plain", text).otherwise(F.regexp_replace(text, pattern, order)))
    # The text holds no mark, so the first of each in the output is the one put there.
    after = F.when(F.col("form") == "psm", F.locate(SUFFIX, F.col("output")) - 4).when(
        F.col("form") == "spm", F.locate(MIDDLE, F.col("output")) - F.locate(PREFIX, F.col("output")) - 3)
    middle = F.when(F.col("form") != "plain", F.length("output") - F.locate(MIDDLE, F.col("output")) - 2)
    return out.withColumns({"prefix_chars": after.cast("long"), "middle_chars": middle.cast("long")})


def restored(output: Column, form: Column) -> Column:
    """The text behind an output of ``fill_in_middle``."""
    suffix_second = F.regexp_replace(output, f"(?s)\\A{PREFIX}(.*?){SUFFIX}(.*?){MIDDLE}(.*+)\\z", "$1$3$2")
    suffix_first = F.regexp_replace(output, f"(?s)\\A{SUFFIX}(.*?){PREFIX}(.*?){MIDDLE}(.*+)\\z", "$2$3$1")
    return F.when(form == "psm", suffix_second).when(form == "spm", suffix_first).otherwise(output)


def document_infilling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill-in-the-middle form of every document: its cuts, and checksums of the output and of the
    text restored from it."""
    out = fill_in_middle(read(spark, tables_dir, "documents").select("doc_id", "text"))
    return out.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                      F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
