"""CSV options under which every text value survives a write and read back exactly.

Spark's defaults trim whitespace, escape quotes with a backslash and read an empty quoted string
back as NULL. These options keep padding, quotes, commas, newlines and the difference between
empty text and NULL.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CSV_NULL = "\\N"


def _texts_changed(df: DataFrame, pattern: str, replacement: str) -> DataFrame:
    def changed(name: str, kind: str) -> Column:
        column = F.col(f"`{name}`")
        return F.regexp_replace(column, pattern, replacement).alias(name) if kind == "string" else column

    return df.select(*(changed(name, kind) for name, kind in df.dtypes))


def mark_null_lookalikes(df: DataFrame) -> DataFrame:
    """Texts that look like the NULL mark, or like a marked one, get one more backslash."""
    return _texts_changed(df, r"\A(\\+N)\z", r"\\$1")


def unmark_null_lookalikes(df: DataFrame) -> DataFrame:
    """Undo ``mark_null_lookalikes`` after a read."""
    return _texts_changed(df, r"\A\\(\\+N)\z", "$1")


CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "false",
    "nullValue": CSV_NULL,
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": CSV_NULL,
    "emptyValue": "",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}
