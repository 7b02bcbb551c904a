"""The win model's features and label as column expressions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The seven model features, in the order the model notebook assembles them.
FEATURES = [
    "TOTAL_FIRST_DOWNS",
    "PASSING_FIRST_DOWNS",
    "YARDS_PER_PLAY",
    "FUMBLES",
    "TOTAL_YARDS",
    "INTERCEPTIONS",
    "PUNTS",
]
LABEL = "WIN_LOSS_BINARY"


def win_label(code: str | Column = "win_loss", positive: str = "W") -> Column:
    """1 when the result code is exactly ``positive``, else 0 (NULL included)."""
    col = F.col(code) if isinstance(code, str) else code
    return F.when(col == F.lit(positive), F.lit(1)).otherwise(F.lit(0)).cast("int")


def is_usable(col: str | Column) -> Column:
    """True when a value is neither NULL nor NaN."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & ~F.isnan(c)


def all_features_usable(features=FEATURES) -> Column:
    return reduce(lambda a, b: a & b, [is_usable(f) for f in features])


def bad_features(features=FEATURES) -> Column:
    """Names of the features that are NULL or NaN, in model order."""
    flagged = [F.when(~is_usable(f), F.lit(f)) for f in features]
    return F.filter(F.array(*flagged), lambda x: x.isNotNull())


def feature_columns(features=FEATURES) -> list[Column]:
    """The features under the notebook's upper-case names."""
    return [F.col(f).alias(f) for f in features]


def training_frame(game_stats: DataFrame, features=FEATURES, label: str = LABEL,
                   extra: list[str] | None = None) -> DataFrame:
    """Rows the model can learn from: every feature usable, plus the 0/1 label."""
    keep = [F.col(c) for c in (extra or [])]
    return (game_stats.where(all_features_usable(features))
            .select(*keep, *feature_columns(features), win_label().alias(label)))
