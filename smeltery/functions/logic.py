"""Boolean column expressions for combining conditions and comparing values."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with SQL OR: true if any is true, even when others are null."""
    return reduce(operator.or_, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with SQL AND."""
    return reduce(operator.and_, conditions)


def is_distinct_from(left: Column, right: Column) -> Column:
    """Test for null-safe inequality, equivalent to SQL's IS DISTINCT FROM."""
    return ~left.eqNullSafe(right)
