"""Point-in-time measures computed by :class:`riskframe.operators.timeline.History`.

A measure at time ``t`` covers the lookback window ``[t - seconds, t - 1]``, or all earlier history when
``seconds`` is None. ``inclusive`` extends the window to include ``t``. Measures are derived from running
aggregates, so the cost per row is constant regardless of how many rows the window contains.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple, Protocol

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)


class PartialAggregate(NamedTuple):
    """A per-event value and its merge function. Partial aggregates with the same name share their computation."""

    name: str
    value: Column
    merge: Callable[[Column], Column]


class RunningAggregates(Protocol):
    """Running aggregates over one key's timeline. Offsets are in seconds relative to the current row."""

    time: Column

    def through(self, partial_agg: PartialAggregate, offset: int) -> Column:
        """Aggregate all events up to and including the offset."""

    def onwards(self, partial_agg: PartialAggregate, offset: int) -> Column:
        """Aggregate the events from the offset through at least the current row."""

    def this_period(
        self, partial_agg: PartialAggregate, seconds: int, offset: int
    ) -> Column:
        """Aggregate from the start of the current tumbling window of length ``seconds`` through the offset."""

    def last_period(self, partial_agg: PartialAggregate, seconds: int) -> Column:
        """Aggregate the events in the previous tumbling window that are at most ``seconds`` old."""


@dataclass(frozen=True, kw_only=True)
class Measure(ABC):
    seconds: int | None = None
    inclusive: bool = False

    def __post_init__(self) -> None:
        if self.seconds is not None and self.seconds < 1:
            raise ValueError(f"seconds must be positive or None, not {self.seconds}")

    @abstractmethod
    def evaluate(self, running: RunningAggregates) -> Column:
        """Return the measure's value for the current row."""

    def report(self, value: Column, has_time: Column) -> Column:
        """Return the final value. Rows with a null timestamp have no history; null keys already yield null."""
        return when(has_time, value)

    @property
    def selection(self) -> Column:
        """The predicate that selects the events for this measure."""
        return lit(True)

    @property
    def _end(self) -> int:
        return 0 if self.inclusive else -1

    def _count(self, running: RunningAggregates, name: str, value: Column) -> Column:
        """Count over the window by subtracting two running counts, which is exact for integers."""
        partial_agg = PartialAggregate(name, value, F.sum)
        total = zeroifnull(running.through(partial_agg, self._end))
        if self.seconds is None:
            return total
        return total - zeroifnull(running.through(partial_agg, -self.seconds - 1))

    def _last_time(
        self, running: RunningAggregates, name: str, condition: Column
    ) -> Column:
        last_time = running.through(
            PartialAggregate(name, when(condition, running.time), F.max), self._end
        )
        return when(self._is_recent(running, last_time), last_time)

    def _is_recent(self, running: RunningAggregates, event_time: Column) -> Column:
        return (
            lit(True)
            if self.seconds is None
            else event_time >= running.time - self.seconds
        )


@dataclass(frozen=True, kw_only=True)
class _EventMeasure(Measure):
    """A measure over events, optionally filtered by the boolean column named in ``where``."""

    where: str | None = None

    @property
    def selection(self) -> Column:
        return lit(True) if self.where is None else col(self.where)

    def _selected(self, value: Column) -> Column:
        return when(self.selection, value)


class Count(_EventMeasure):
    """The number of events; 0 if there are none."""

    def evaluate(self, running: RunningAggregates) -> Column:
        return self._count(running, f"count_{self.where}", self._selected(lit(1)))

    def report(self, value: Column, has_time: Column) -> Column:
        return zeroifnull(super().report(value, has_time))


class LastTime(_EventMeasure):
    """The timestamp of the latest event; null if there is none."""

    def evaluate(self, running: RunningAggregates) -> Column:
        return self._last_time(running, f"last_{self.where}", self.selection)


class FirstTime(_EventMeasure):
    """The timestamp of the earliest event; null if there is none."""

    def evaluate(self, running: RunningAggregates) -> Column:
        partial_agg = PartialAggregate(
            f"first_{self.where}", self._selected(running.time), F.min
        )
        first_time = (
            running.onwards(partial_agg, -self.seconds)
            if self.seconds
            else running.through(partial_agg, self._end)
        )
        return when(first_time <= running.time + self._end, first_time)


@dataclass(frozen=True)
class Latest(Measure):
    """The column's value in the latest event, even if null. Ties within a second resolve to the greatest value."""

    column: str

    def evaluate(self, running: RunningAggregates) -> Column:
        timestamped_value = struct(
            running.time.alias("time"), col(self.column).alias("value")
        )
        latest = running.through(
            PartialAggregate(f"latest_{self.column}", timestamped_value, F.max),
            self._end,
        )
        return when(self._is_recent(running, latest["time"]), latest["value"])


@dataclass(frozen=True)
class Attribute(Measure):
    """A column from a static table with one row per key. Equivalent to a left join, without the extra shuffle."""

    column: str

    def evaluate(self, running: RunningAggregates) -> Column:
        return running.through(
            PartialAggregate(f"attribute_{self.column}", col(self.column), F.max),
            self._end,
        )

    def report(self, value: Column, has_time: Column) -> Column:
        return value


@dataclass(frozen=True)
class _NumericMeasure(Measure):
    """A measure over a numeric column's non-null values."""

    column: str

    def _n_amounts(self, running: RunningAggregates) -> Column:
        return self._count(
            running, f"filled_{self.column}", col(self.column).isNotNull().cast("int")
        )


class CountValues(_NumericMeasure):
    """The number of non-null values in the column; 0 if there are none."""

    def evaluate(self, running: RunningAggregates) -> Column:
        return self._n_amounts(running)

    def report(self, value: Column, has_time: Column) -> Column:
        return zeroifnull(super().report(value, has_time))


class Sum(_NumericMeasure):
    """The sum of the column's non-null values; null if there are none.

    Running sums are never subtracted, so large values outside the window cannot cause precision loss. Instead,
    the lookback window is split into the end of one tumbling window of the same length and the start of the next.
    """

    def evaluate(self, running: RunningAggregates) -> Column:
        partial_agg = PartialAggregate(
            f"sum_{self.column}", col(self.column).cast("double"), F.sum
        )
        if self.seconds is None:
            return running.through(partial_agg, self._end)
        previous_sum = running.last_period(partial_agg, self.seconds)
        current_sum = running.this_period(partial_agg, self.seconds, self._end)
        return coalesce(previous_sum + current_sum, previous_sum, current_sum)


class Mean(Sum):
    """The mean of the column's non-null values; null if there are none."""

    def evaluate(self, running: RunningAggregates) -> Column:
        return try_divide(super().evaluate(running), self._n_amounts(running))
