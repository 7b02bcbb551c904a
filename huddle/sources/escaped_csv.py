"""CSV files that lose nothing: a dialect in which every value reads back as it was.

Plain CSV can't tell NULL from empty text, and line breaks in text keep a file from
being read in pieces. Here every value is quoted, NULL is ``\\N``, and text has its
backslashes, line feeds and carriage returns written as ``\\\\``, ``\\n`` and ``\\r``. So
each record is one line, and Spark splits large files over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from huddle.sources.catalog import quote

TIMESTAMPS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX"      # microseconds, and offsets to the second
OPTIONS = {"header": True, "sep": ",", "quote": '"', "escape": '"', "nullValue": r"\N", "timestampFormat": TIMESTAMPS,
           "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def escaped(text: Column) -> Column:
    for plain, code in (("\\", r"\\"), ("\n", r"\n"), ("\r", r"\r")):
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescaped(text: Column) -> Column:
    # Between doubled backslashes, each backslash begins the code of a line break.
    parts = F.transform(F.split(text, r"\\\\", -1), lambda part: F.replace(
        F.replace(part, F.lit(r"\n"), F.lit("\n")), F.lit(r"\r"), F.lit("\r")))
    return F.array_join(parts, "\\")


def _text_columns(df: DataFrame, change) -> DataFrame:
    return df.select(*(change(F.col(quote(f.name))).alias(f.name) if isinstance(f.dataType, StringType) else F.col(quote(f.name))
                       for f in df.schema.fields))


def write_escaped_csv(df: DataFrame, path: str) -> None:
    """Write ``df``, whose columns hold no arrays, maps or structs, to a new folder of part files."""
    _text_columns(df, escaped).write.options(**OPTIONS, quoteAll=True).csv(path)


def read_escaped_csv(spark: SparkSession, path: str | list[str], schema: StructType | str, mode: str = "FAILFAST") -> DataFrame:
    """Read what :func:`write_escaped_csv` wrote, with the declared columns."""
    return _text_columns(spark.read.options(**OPTIONS).schema(schema).option("mode", mode).csv(path), unescaped)
