"""Helpers for models that keep one score column per class."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_position, expr, greatest


def softmax(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert each row's log scores to probabilities that sum to 1."""
    return (
        df.withColumn("_peak", greatest(*columns))
        .withColumns({name: expr(f"exp(`{name}` - _peak)") for name in columns})
        .withColumn("_mass", expr(" + ".join(f"`{name}`" for name in columns)))
        .withColumns({name: expr(f"`{name}` / _mass") for name in columns})
        .drop("_peak", "_mass")
    )


def argmax(scores: Sequence[Column | str]) -> Column:
    """Return the zero-based index of the highest score, choosing the first on ties."""
    return (array_position(array(*scores), greatest(*scores)) - 1).cast("int")
