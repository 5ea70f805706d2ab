"""Point-in-time aggregates over each key's event history, as of each row's timestamp.

Base rows and historical events are unioned into one timeline per key, and every measure is derived from
cumulative window aggregates over it. This takes a single shuffle and avoids both range joins and repeated
aggregation of sliding frames. Each window sort buffers its own copy of a task's rows, so the partition
count scales with both the row count and the number of sorts.

Partitioning by key alone would put a hot key's entire history in one task, so hot keys are handled separately:

1. Their events are pre-aggregated to one row per second, with partial aggregation before the shuffle.
2. The timeline is split into time blocks. Each block also gets a copy of the preceding rows within its
   lookback window, and one carry-forward row with the totals of all older events.
3. The same windows run over each block, whose size is bounded by its duration regardless of data volume.
4. The results are co-partitioned with the base rows by key and second in the main shuffle, which
   distributes them evenly.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    first,
    greatest,
    isnull,
    lag,
    last,
    lit,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from riskframe.functions.times import DAY, period_number
from riskframe.functions.values import Names, any_of, as_names
from riskframe.operators.measures import Count, Latest, Measure, PartialAggregate, Sum
from riskframe.operators.relational import alias_columns, union_by_name
from riskframe.operators.skew import (
    estimate_load,
    range_repartition_by_size,
    repartition_by_size,
)

BLOCK_SECONDS = 4 * DAY

_SECOND = "_second"
_BLOCK = "_block"
_LAST_BLOCK = "_last_block"
_WANTED = "_wanted"
_ANSWER = "_answer"
_SALT_BUCKETS = 1024
# Sentinel epochs: tables without a time column sort before all real timestamps, and null timestamps after.
_ALWAYS, _NEVER = -(10**14), 10**14


class EventSource(NamedTuple):
    """An event table, its epoch-seconds column, and the measures to compute, keyed by output name.

    If there is no time column, the rows are treated as preceding every timestamp.
    """

    frame: DataFrame
    time: str | None
    measures: Mapping[str, Measure]


class History:
    """Point-in-time measures per key for the rows of ``base``.

    ``measures`` are computed over ``base`` itself; ``others`` adds event sources with the same key columns.
    ``time`` holds integer epoch seconds. A null key or timestamp never matches, on either side.

    The constructor runs one small Spark job to detect hot keys and seconds and to compute ``estimated_rows``.
    It samples all tables, or only ``sized_by`` when the other tables are derived from those.

    Set ``sparse`` when ``base`` has far fewer rows than ``others``. Events older than all lookback windows
    of their key are then pre-aggregated into one row before the window sorts, at the cost of an extra shuffle.
    """

    def __init__(
        self,
        base: DataFrame,
        by: Names,
        time: str,
        measures: Mapping[str, Measure] | None = None,
        others: Sequence[EventSource] = (),
        *,
        sized_by: Sequence[DataFrame] | None = None,
        block_seconds: int = BLOCK_SECONDS,
        sparse: bool = False,
    ) -> None:
        event_sources = [
            EventSource(base, time, measures or {}),
            *map(_filter_relevant_events, others),
        ]
        self._base = base
        self._keys = as_names(by)
        self._time = time
        self._sparse = sparse
        self._measures = {
            name: measure
            for events in event_sources
            for name, measure in events.measures.items()
        }
        self._sources = [
            _Source(events, self._keys, index)
            for index, events in enumerate(event_sources)
        ]
        self._suffixes = {
            name: column
            for source in self._sources
            for name, column in source.suffixes.items()
        }
        self._running = {
            name: column
            for source in self._sources
            for name, column in source.running.items()
        }
        self._values = {
            name: value
            for source in self._sources
            for name, value in source.values.items()
        }
        self._reach = max(source.reach for source in self._sources)
        self._block_seconds = max(block_seconds, self._reach)
        other_dfs = [
            df
            for df in sized_by or [events.frame for events in event_sources]
            if df is not base
        ]
        self._sorts = len(
            {order for source in self._sources for order in source.orders}
        )
        load = estimate_load(
            base.withColumn(_SECOND, _epoch_or_sentinel(time)),
            by,
            _SECOND,
            other_dfs,
            self._sorts,
        )
        self._is_busy, self._is_crowded = load.busy
        self._busy_rows = load.busy_rows
        self.estimated_rows = load.rows

    def attach(self, df: DataFrame | None = None) -> DataFrame:
        """Add the measures to the base table, or to ``df``, which must hold all base rows and may add columns."""
        df = self._base if df is None else df
        base_source, *other_sources = self._sources
        return self._measure(base_source.with_parts(df), df.columns, other_sources)

    def attach_to_some(self, df: DataFrame) -> DataFrame:
        """Add the measures to a subset of the base rows, using the full base table as history."""
        return self._measure(
            df.withColumn(_SECOND, _epoch_or_sentinel(self._time)),
            df.columns,
            self._sources,
        )

    def _measure(
        self, df: DataFrame, columns: Sequence[str], sources: Sequence["_Source"]
    ) -> DataFrame:
        df = df.withColumn(_WANTED, lit(True))
        event_dfs = [
            self._condensed(source) if self._sparse else source.events()
            for source in sources
            if source.parts
        ]
        running_aggs, values, buffered_rows = (
            self._running,
            self._values,
            self.estimated_rows * self._sorts,
        )
        if self._is_busy is None:
            timeline = repartition_by_size(
                union_by_name([df, *event_dfs]), self._keys, buffered_rows
            ).withColumn(_BLOCK, lit(0))
        else:
            non_skewed_dfs = [
                event_df.filter(~self._is_busy).withColumn(_BLOCK, lit(0))
                for event_df in event_dfs
            ]
            timeline = union_by_name(
                [*self._brought_together(df, self._busy_answers()), *non_skewed_dfs]
            )
            timeline = repartition_by_size(
                timeline, [*self._keys, _BLOCK], buffered_rows
            )
            running_aggs = running_aggs | {
                _ANSWER: first(_ANSWER, ignorenulls=True).over(
                    _block_window(self._keys)
                )
            }
            values = {
                name: when(self._is_busy, col(_ANSWER)[name]).otherwise(value)
                for name, value in values.items()
            }
        has_key = ~any_of(*map(isnull, self._keys))
        has_time = col(_SECOND) != _NEVER
        measure_columns = {
            name: self._measures[name].report(when(has_key, values[name]), has_time)
            for name in values
        }
        return (
            timeline.withColumns(self._suffixes)
            .withColumns(running_aggs)
            .filter(_WANTED)
            .select(*columns, *alias_columns(measure_columns))
        )

    def _condensed(self, source: "_Source") -> DataFrame:
        """Return events of non-skewed keys up to each key's latest base row.

        Events older than all lookback windows of their key are aggregated into one row.
        """
        bounds = self._base.withColumn(_SECOND, _epoch_or_sentinel(self._time)).groupBy(
            *self._keys
        )
        bounds = bounds.agg(
            (F.min(_SECOND) - self._reach - 1).alias("_before"),
            F.max(_SECOND).alias("_until"),
        )
        events = (
            source.events()
            if self._is_busy is None
            else source.events().filter(~self._is_busy)
        )
        events, bounds = (
            repartition_by_size(df, self._keys, self.estimated_rows)
            for df in (events, bounds)
        )
        return (
            events.join(bounds.hint("shuffle_hash"), self._keys)
            .filter(col(_SECOND) <= col("_until"))
            .groupBy(*self._keys, greatest(_SECOND, "_before").alias(_SECOND))
            .agg(
                *[
                    agg.merge(col(name)).alias(name)
                    for name, agg in source.parts.items()
                ]
            )
        )

    def _brought_together(
        self, df: DataFrame, hot_key_results: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Assign one block per hot key and second, so that its rows and result land in the same partition.

        If a single second is also skewed, salt its rows and replicate the result to every salt bucket.
        """
        salt, max_salt = lit(0), lit(0)
        if self._is_crowded is not None:
            salt = when(
                self._is_crowded, spark_partition_id() % _SALT_BUCKETS
            ).otherwise(0)
            max_salt = when(self._is_crowded, _SALT_BUCKETS - 1).otherwise(0)
        block = col(_SECOND) * _SALT_BUCKETS
        return (
            df.withColumn(_BLOCK, when(self._is_busy, block + salt).otherwise(0)),
            hot_key_results.withColumn(
                _BLOCK, explode(sequence(block, block + max_salt))
            ),
        )

    def _busy_answers(self) -> DataFrame:
        """Compute a struct of measures for each hot key and second in the base table."""
        timeline = union_by_name(
            source.blocks(
                self._is_busy, self._block_seconds, wanted=source is self._sources[0]
            )
            for source in self._sources
        )
        if any(measure.seconds is None for measure in self._measures.values()):
            timeline = union_by_name([timeline, self._carried_totals(timeline)])
        # Double the size estimate because a row can be replicated into a second block.
        timeline = range_repartition_by_size(
            timeline, [*self._keys, _BLOCK], 2 * self._busy_rows * self._sorts
        )
        result_struct = struct(*alias_columns(self._values)).alias(_ANSWER)
        windowed_df = timeline.withColumns(self._suffixes).withColumns(self._running)
        return windowed_df.filter(_WANTED).select(*self._keys, _SECOND, result_struct)

    def _carried_totals(self, timeline: DataFrame) -> DataFrame:
        """Build a leading carry-forward row per block, aggregating all events too old to be replicated into it."""
        partial_aggs = {
            name: agg for source in self._sources for name, agg in source.parts.items()
        }
        is_last_copy = col(_BLOCK) == col(_LAST_BLOCK)
        totals = {
            name: agg.merge(when(is_last_copy, col(name)))
            for name, agg in partial_aggs.items()
        }
        preceding_blocks = (
            Window.partitionBy(*self._keys)
            .orderBy(_BLOCK)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prior_totals = {
            name: agg.merge(col(name)).over(preceding_blocks)
            for name, agg in partial_aggs.items()
        }
        carry_forward_epoch = col(_BLOCK) * self._block_seconds - self._reach - 1
        block_totals = timeline.groupBy(*self._keys, _BLOCK).agg(*alias_columns(totals))
        return block_totals.withColumns({**prior_totals, _SECOND: carry_forward_epoch})


def trailing_count(
    df: DataFrame, by: Names, time: str, seconds: int, name: str
) -> DataFrame:
    """Count the key's rows in ``[t - seconds, t - 1]``."""
    return History(df, by, time, {name: Count(seconds=seconds)}).attach()


def trailing_sum(
    df: DataFrame, by: Names, time: str, value: str, seconds: int, name: str
) -> DataFrame:
    """Sum ``value`` over the key's rows in ``[t - seconds, t - 1]``; null if the window is empty."""
    return History(df, by, time, {name: Sum(value, seconds=seconds)}).attach()


def interval_count(
    left: DataFrame,
    right: DataFrame,
    by: Names,
    left_time: str,
    right_time: str,
    seconds: int,
    name: str,
) -> DataFrame:
    """For each left row, count the right rows with the same key in ``[t - seconds, t - 1]``."""
    return History(
        left,
        by,
        left_time,
        others=[EventSource(right, right_time, {name: Count(seconds=seconds)})],
    ).attach()


def asof_join(
    left: DataFrame,
    right: DataFrame,
    by: Names,
    left_time: str,
    right_time: str,
    columns: Mapping[str, str],
    inclusive: bool = True,
) -> DataFrame:
    """Join each left row to its key's latest right row as of ``left_time``, with no lookback limit.

    ``columns`` maps output names to right columns. All values come from the same row and are null if there
    is no match. Timestamp ties go to the row with the greatest values, compared in the order of ``columns``.
    """
    packed_right = right.withColumn("_row", struct(*alias_columns(columns)))
    right_source = EventSource(
        packed_right, right_time, {"_match": Latest("_row", inclusive=inclusive)}
    )
    return (
        History(left, by, left_time, others=[right_source])
        .attach()
        .select(*left.columns, "_match.*")
    )


def with_previous_event(
    df: DataFrame,
    by: Names,
    time: str,
    columns: Names,
    within: int,
    block_seconds: int = BLOCK_SECONDS,
) -> DataFrame:
    """Pair each distinct event with its predecessor, keeping only pairs at most ``within`` seconds apart.

    Each key's events are ordered by ``time``, then ``columns``. The ``previous`` struct holds those fields
    of the preceding event. Each key is partitioned into time blocks that overlap by ``within`` seconds.
    """
    keys = as_names(by)
    order_columns = [time, *as_names(columns)]
    event_block = period_number(time, block_seconds)
    blocks = sequence(event_block, period_number(col(time) + within, block_seconds))
    events = (
        df.dropna(subset=keys)
        .select(*keys, *order_columns)
        .distinct()
        .withColumn(_BLOCK, explode(blocks))
    )
    previous = lag(struct(*order_columns)).over(
        Window.partitionBy(*keys, _BLOCK).orderBy(*order_columns)
    )
    return (
        events.withColumn("previous", previous)
        .filter(
            (col(_BLOCK) == event_block) & (col(time) - col("previous")[time] <= within)
        )
        .drop(_BLOCK)
    )


class _Source:
    """A timeline source that tracks the partial aggregates, sort orders and running aggregates its measures need."""

    def __init__(self, events: EventSource, keys: list[str], number: int) -> None:
        self._events = events
        self._keys = keys
        self._prefix = f"_{number}_"
        self.orders: set[tuple[bool, int | None]] = set()
        self._forwards = self._sorted()
        self.time = col(_SECOND)
        self.reach = max(
            (measure.seconds or 0 for measure in events.measures.values()), default=0
        )
        self.parts: dict[str, PartialAggregate] = {}
        self.suffixes: dict[str, Column] = {}
        self.running: dict[str, Column] = {}
        self.values = {
            name: measure.evaluate(self) for name, measure in events.measures.items()
        }

    def through(self, agg: PartialAggregate, offset: int) -> Column:
        return self._register(agg, f"through_{-offset}", self._forwards, offset)

    def onwards(self, agg: PartialAggregate, offset: int) -> Column:
        return self._register(
            agg, f"onwards_{-offset}", self._sorted(backwards=True), -offset
        )

    def this_period(self, agg: PartialAggregate, seconds: int, offset: int) -> Column:
        return self._register(
            agg, f"period_{seconds}_{-offset}", self._sorted(period=seconds), offset
        )

    def last_period(self, agg: PartialAggregate, seconds: int) -> Column:
        """Aggregate the part of the lookback window that falls in the previous period.

        Compute a suffix aggregate from each row to the end of its period, then read it from the window's oldest row.
        """
        column = self._prefix + agg.name
        suffix_column = f"{column}_rest_{seconds}"
        oldest_column = f"_oldest_{seconds}"
        self.parts[column] = agg
        self.suffixes[suffix_column] = agg.merge(col(column)).over(
            self._sorted(backwards=True, period=seconds)
        )
        window = self._sorted(backwards=True).rangeBetween(
            Window.unboundedPreceding, seconds
        )
        self.running |= {
            oldest_column: last(_SECOND).over(window),
            f"{oldest_column}{suffix_column}": last(suffix_column).over(window),
        }
        return when(
            period_number(oldest_column, seconds) < period_number(self.time, seconds),
            col(f"{oldest_column}{suffix_column}"),
        )

    def _sorted(self, backwards: bool = False, period: int | None = None) -> WindowSpec:
        self.orders.add((backwards, period))
        return _block_window(self._keys, backwards, period)

    def _register(
        self, agg: PartialAggregate, frame_name: str, window: WindowSpec, frame_end: int
    ) -> Column:
        column = self._prefix + agg.name
        name = f"{column}_{frame_name}"
        if name not in self.running:
            self.parts[column] = agg
            frame = window.rangeBetween(Window.unboundedPreceding, frame_end)
            self.running[name] = agg.merge(col(column)).over(frame)
        return col(name)

    def with_parts(self, df: DataFrame) -> DataFrame:
        timestamped_df = df.withColumn(_SECOND, _epoch_or_sentinel(self._events.time))
        return timestamped_df.withColumns(
            {name: agg.value for name, agg in self.parts.items()}
        )

    def events(self) -> DataFrame:
        return self.with_parts(self._events.frame.dropna(subset=self._keys)).select(
            *self._keys, _SECOND, *self.parts
        )

    def blocks(self, key_filter: Column, block_seconds: int, wanted: bool) -> DataFrame:
        """Aggregate events matching ``key_filter`` to one row per key and second, and assign time blocks.

        A row is also replicated into the next block if it falls within that block's lookback window.
        """
        agg_exprs = [
            agg.merge(col(name)).alias(name) for name, agg in self.parts.items()
        ]
        last_block = period_number(self.time + self.reach, block_seconds)
        event_block = period_number(self.time, block_seconds)
        return (
            self.events()
            .filter(key_filter)
            .groupBy(*self._keys, _SECOND)
            .agg(last_block.alias(_LAST_BLOCK), *agg_exprs)
            .withColumn(_BLOCK, explode(sequence(event_block, col(_LAST_BLOCK))))
            .withColumn(_WANTED, lit(wanted) & (col(_BLOCK) == event_block))
        )


def _epoch_or_sentinel(time: str | None) -> Column:
    return lit(_ALWAYS) if time is None else coalesce(time, lit(_NEVER))


def _block_window(
    keys: Sequence[str], backwards: bool = False, period: int | None = None
) -> WindowSpec:
    period_keys = [period_number(_SECOND, period)] if period else []
    return Window.partitionBy(*keys, _BLOCK, *period_keys).orderBy(
        desc(_SECOND) if backwards else _SECOND
    )


def _filter_relevant_events(events: EventSource) -> EventSource:
    """Drop events that no measure uses, early enough for predicate pushdown to the scan."""
    is_relevant = any_of(*[measure.selection for measure in events.measures.values()])
    return events._replace(frame=events.frame.filter(is_relevant))
