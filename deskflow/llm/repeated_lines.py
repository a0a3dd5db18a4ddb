"""Removal of runs of lines that occurred before, by winnowing over line hashes.

A run of text counts if it has ``RUN_LINES`` lines or ``LINE_WORDS`` words, so a repeated sentence
goes wherever it stands. Shorter lines by themselves stay: headings and answers recur without being
copies. Programs repeat short runs of lines by nature and break without them, so a run with a line
of code in it only counts if it has ``CODE_LINES`` lines, or ``CODE_WORDS`` words within
``RUN_LINES`` lines.

Each window selects the least of its line hashes as its fingerprint, so equal windows select the
same one and no repeated run is missed. Only windows whose fingerprint occurs more than once are
compared, by two independent hashes of all their lines; each match is extended by the windows next
to it that match as well, and all but the first occurrence go. Everything is built from DataFrame
functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskflow.llm.rows import ROW_KEY, read, with_row_key
from deskflow.sources.sinks import checkpoint

RUN_LINES = 3
LINE_WORDS = 5
CODE_LINES = 10
CODE_WORDS = 50
# Indented lines, and those that end like a statement, a block or a call.
CODE = r"^(\t| {2,})|([;{}]|\):|\w\(.*\))\s*$"


def _fingerprints(lines: str, run_lines: int, line_words: int, code_lines: int):
    """Array of the windows of a text: fingerprint, two hashes of the content, first line and number
    of lines. Blank lines take no part; a window reaches over them.

    Windows of text have ``run_lines`` lines, or fewer that hold ``line_words`` words and would not
    without their first or without their last line. Such windows cover every longer run."""
    counted = max(line_words, CODE_WORDS)
    written = F.expr(f"""filter(transform({lines}, (line, i) -> struct(i AS at, xxhash64(rtrim(line)) AS hash, xxhash64('second', rtrim(line)) AS other,
        size(split(trim(BOTH ' \\t\\r' FROM line), '\\\\s+', {counted})) AS words, line RLIKE r'{CODE}' AS code, trim(line) = '' AS blank)), x -> NOT x.blank)""")

    def windows(n: int) -> str:
        def each(field: str, start: int = 0, end: int = n) -> list[str]:
            return [f"_written[i + {k}].{field}" for k in range(start, end)]

        def words(start: int, end: int) -> str:
            return " + ".join(["0", *each("words", start, end)])

        code = f"({' OR '.join(each('code'))})"
        least = f"{words(0, n)} >= {line_words} AND ({words(1, n)} < {line_words} OR {words(0, n - 1)} < {line_words})"
        text = "false" if n > run_lines else "true" if n == run_lines else least
        program = "true" if n == code_lines else f"{words(0, n)} >= {CODE_WORDS}"
        return f"""transform(filter(sequence(0, size(_written)), i -> i + {n} <= size(_written) AND IF({code}, {program}, {text})),
            i -> struct(array_min(array({', '.join(each('hash'))})) AS fingerprint, xxhash64({', '.join(each('hash'))}) AS content,
            xxhash64({', '.join(each('other'))}) AS other, _written[i].at AS first, _written[i + {n - 1}].at - _written[i].at + 1 AS n))"""

    return written, F.expr(f"concat({', '.join(windows(n) for n in sorted({*range(1, run_lines + 1), code_lines}))})")


def remove_repeated_lines(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", run_lines: int = RUN_LINES,
                          line_words: int = LINE_WORDS, code_lines: int = CODE_LINES) -> DataFrame:
    """Delete every run of lines that also stands earlier: in a row with a smaller id, or before in
    the same text. Lines are equal up to spaces at their end.

    Returns all columns with the text replaced by what is left of it, ``n_lines`` and
    ``n_removed``, one row per input row. Null ids come first, and of rows with one id the order in
    storage decides, so a repeated row loses its runs. A null text stays null, with no lines.
    Columns of ``documents`` named like the new ones are replaced.
    """
    rows = with_row_key(documents)
    place = F.struct(F.col(id_col).isNotNull().alias("a"), F.col(id_col).alias("b"), *[F.col(k) for k in ROW_KEY])
    written, windows = _fingerprints("_lines", run_lines, line_words, code_lines)
    cut = rows.where(F.col(text_col).isNotNull()).select(place.alias("row"), F.split(text_col, "\n").alias("_lines"))
    cut = cut.select("row", written.alias("_written")).select("row", F.inline(windows))
    cut = checkpoint(cut)
    repeated = cut.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("times")).where("times > 1").select("fingerprint")
    open_ = cut.join(repeated, "fingerprint", "left_semi")
    # Dealt by content, not by fingerprint: a common line is the fingerprint of many different windows.
    same = ["content", "other"]
    first = open_.groupBy(*same).agg(F.min(F.struct("row", "first")).alias("earliest"), F.count(F.lit(1)).alias("times")).where("times > 1")
    later = open_.join(first.drop("times"), same).where(F.struct("row", "first") > F.col("earliest"))
    gone = later.groupBy("row").agg(F.flatten(F.collect_set(F.expr("sequence(first, first + n - 1)"))).alias("_gone"))
    gone = gone.select(*[F.col(f"row.{k}").alias(k) for k in ROW_KEY], F.array_distinct("_gone").alias("_gone"))

    kept = [c for c in rows.columns if c not in (*ROW_KEY, "n_lines", "n_removed", text_col)]
    lines = F.split(text_col, "\n")
    left = F.expr("transform(array_except(sequence(0, size(_lines) - 1), _gone), i -> _lines[i])")
    text = F.when(F.col("_gone").isNull(), F.col(text_col)).otherwise(F.array_join(left, "\n"))
    out = rows.join(gone, list(ROW_KEY), "left").withColumn("_lines", lines)
    return out.select(*[F.col(f"`{c}`") for c in kept], text.alias(text_col), F.coalesce(F.when(F.col(text_col).isNotNull(), F.size("_lines")), F.lit(0)).alias("n_lines"),
                      F.coalesce(F.when(F.col("_gone").isNotNull(), F.size("_gone")), F.lit(0)).alias("n_removed"))


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the runs of lines that an earlier one holds."""
    return remove_repeated_lines(read(spark, tables_dir, "documents")).select("doc_id", "text", "n_lines", "n_removed")
