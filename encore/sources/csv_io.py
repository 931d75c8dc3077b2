"""Report files: UTF-8 CSV folders with a header row and the literal NULL for missing values.

Quotes inside values are doubled (RFC 4180) rather than backslash-escaped, so
other tools read the files too, and leading or trailing spaces are kept as
they are.  Reading always takes a declared schema and fails on a malformed
row instead of guessing types or dropping it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_OPTIONS = {"header": "true", "nullValue": "NULL", "escape": '"', "encoding": "UTF-8",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_report_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a CSV folder, replacing any earlier output; sorted input keeps its order across part files."""
    df.write.mode("overwrite").options(**_OPTIONS).csv(path)


def read_report_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV folder written by :func:`write_report_csv` with a declared schema."""
    return (spark.read.schema(schema).options(**_OPTIONS)
            .option("mode", "FAILFAST").option("multiLine", "true").csv(path))
