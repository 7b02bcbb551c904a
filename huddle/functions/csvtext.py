"""CSV text as Spark column expressions: records, fields, unquoting.

Rules: comma separator; a field may be double-quoted, a doubled quote inside
standing for one; LF or CRLF ends a record; empty lines are not records; the
first record is the header. Everything runs on the JVM, row by row, so a
folder of files parses in parallel with one file per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field per match: a comma, then a quoted field (doubled quotes inside) or a
# run of non-commas. Possessive repeats keep long fields off the call stack.
FIELD_PATTERN = r',("(?:[^"]++|"")*+"|[^,]*)'


def records(content: str | Column) -> Column:
    """The non-empty records of a text, header first."""
    col = F.col(content) if isinstance(content, str) else content
    return F.filter(F.split(col, r"\r?\n"), lambda x: x != F.lit(""))


def raw_fields(record: Column) -> Column:
    """The fields of one record as written, quotes included."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """Strip surrounding quotes and undouble inner quotes."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(F.substring(field, 2, 1 << 30), r'"$', "")
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def fields(record: Column) -> Column:
    """Field values of one record, unquoted; empty fields, quoted or not, become NULL."""
    return F.transform(raw_fields(record), lambda f: F.nullif(unquote(f), F.lit("")))
