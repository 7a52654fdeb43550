"""The bank ledger as delivered: semicolon-separated text files.

A file has a header line. Text fields may be quoted, with quotes inside them
doubled; an empty field is null and a quoted empty one is empty text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LEDGER_FIELDS = "txn_id long, account_id long, date date, type string, operation string, amount double, balance double, k_symbol string"
#: How reader and writer agree on a file.
FORMAT = {
    "sep": ";",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
#: Stands for a quoted empty field while a file is read; no delivered text holds this character.
EMPTY = "\x00"


def read_delimited(spark: SparkSession, path: str, fields: str = LEDGER_FIELDS) -> DataFrame:
    """Typed rows of every file at ``path`` and ``record``: null for good
    rows, the text of the record where a field is missing, surplus or unreadable."""
    options = {**FORMAT, "multiLine": "true", "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "record", "emptyValue": EMPTY}
    rows = spark.read.schema(f"{fields}, record string").options(**options).csv(path)
    texts = {f.name: F.when(F.col(f.name) == EMPTY, "").otherwise(F.col(f.name)) for f in rows.schema if f.dataType.typeName() == "string" and f.name != "record"}
    return rows.withColumns(texts)
