"""Text normalisation for names keyed by hand in the statistics feed."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

_SPACE_RUN = re.compile(r"\s+")


def tidy_name_text(name: str | None) -> str | None:
    """NFC, edge white space removed, inner runs collapsed to one space."""
    return None if name is None else _SPACE_RUN.sub(" ", unicodedata.normalize("NFC", name).strip())


def fold_name_text(name: str | None) -> str | None:
    """Like :func:`tidy_name_text`, and case folded."""
    return None if name is None else tidy_name_text(name).casefold()


@F.pandas_udf(StringType())
def tidy_name(names: pd.Series) -> pd.Series:
    """Vectorised :func:`tidy_name_text`."""
    return names.map(tidy_name_text)


@F.pandas_udf(StringType())
def fold_name(names: pd.Series) -> pd.Series:
    """Vectorised :func:`fold_name_text`; Spark has no Unicode normalisation or case folding."""
    return names.map(fold_name_text)
