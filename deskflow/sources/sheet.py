"""The hand-kept override sheet, read from its CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

# Fixed schema of the export: four text columns, never inferred.
SHEET_SCHEMA = StructType([
    StructField("uuid", StringType()),
    StructField("name", StringType()),
    StructField("parent_domain", StringType()),
    StructField("decided_by", StringType()),
])

# CSV dialect of the export: a header line, RFC 4180 quoting (a quote inside a quoted field
# is doubled), line breaks allowed inside quoted fields, an empty field for a missing value.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
    "encoding": "UTF-8",
    "mode": "PERMISSIVE",
}


def read_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read the sheet export with the fixed schema. Values keep their surrounding spaces,
    case and letters; only an empty field reads as NULL."""
    return spark.read.schema(SHEET_SCHEMA).options(**CSV_OPTIONS).csv(path)


def write_sheet(sheet: DataFrame, path: str) -> None:
    """Write rows in the export's CSV dialect (NULL and empty text both as an empty field)."""
    sheet.select(*SHEET_SCHEMA.fieldNames()).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
