"""Scalar column expressions: IP addresses, NaN handling, null-safe comparisons and flags."""

from collections.abc import Collection, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    lit,
    nanvl,
    substring_index,
    when,
)

ColumnOrName = Column | str
Names = str | Sequence[str]


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def as_names(names: Names) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def ip_country(address: ColumnOrName) -> Column:
    """Extract the country code, which the service's IP addresses store before the first dot."""
    return substring_index(address, ".", 1)


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null, since exports use NaN for missing numeric values."""
    return nanvl(value, lit(None).cast("double"))


def null_safe_mismatch(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return true if the values differ or exactly one is null. Never returns null."""
    return ~as_column(left).eqNullSafe(as_column(right))


def null_to_false(condition: ColumnOrName) -> Column:
    """Evaluate the condition, treating null as false."""
    return as_column(condition).eqNullSafe(True)


def null_safe_isin(value: ColumnOrName, choices: Collection[object]) -> Column:
    """Like ``isin``, but None in ``choices`` matches null. Never returns null."""
    value = as_column(value)
    is_match = value.isNotNull() & value.isin(
        [choice for choice in choices if choice is not None]
    )
    return is_match | value.isNull() if None in choices else is_match


def any_of(*conditions: Column) -> Column:
    return reduce(or_, conditions, lit(False))


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, sorted alphabetically."""
    return array_compact(
        array(*[when(conditions[name], name) for name in sorted(conditions)])
    )


def near_threshold_flag(
    amount: ColumnOrName, threshold: float, margin: float = 0.1
) -> Column:
    """Return true for amounts in ``[threshold * (1 - margin), threshold)``."""
    amount = as_column(amount)
    return (amount >= threshold * (1 - margin)) & (amount < threshold)
