"""Ordered window functions that stay parallel on skewed data.

A window processes each group in a single task, which adaptive query execution cannot split.
`OrderedGroups` detects skewed groups by sampling and range-partitions them into blocks of
consecutive rows. The window then runs per block, and state from other blocks (an adjacent row,
a count, a maximum, moments) is joined in from a table with one row per block. Sampling affects
only the block boundaries, never the result. Without skewed groups, the plan is a regular window.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    first,
    from_json,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from tercet.execution import get_shuffle_parallelism
from tercet.functions.moments import (
    merge_all_moments,
    merge_moments,
    aggregate_moments,
    window_moments,
    correct_constant_mean,
)
from tercet.operators.skew import SAMPLES_PER_BLOCK, find_hot_keys

BLOCK_COLUMN = "_block"


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True, eq=False)
class _BlockBoundaries:
    """Block boundaries for skewed groups; ``places`` holds the ``count`` sorted lower bounds."""

    columns: tuple[str, ...]
    oversized: Column
    places: Column
    count: int

    def number_blocks(self, df: DataFrame) -> DataFrame:
        """Add `BLOCK_COLUMN` by binary search, using one projection per step to allow codegen."""
        sort_key = when(self.oversized, struct(*self.columns))
        df = df.withColumns(
            {"_place": sort_key, "_cuts": self.places, BLOCK_COLUMN: lit(0)}
        )
        for bit in reversed(range(self.count.bit_length())):
            candidate = f"{BLOCK_COLUMN} + {1 << bit}"
            step_expr = f"if(_place >= get(_cuts, {candidate} - 1), {candidate}, {BLOCK_COLUMN})"
            df = df.withColumn(BLOCK_COLUMN, expr(step_expr))
        return df.drop("_place", "_cuts")


@dataclass(frozen=True, eq=False)
class OrderedGroups:
    """A grouping by ``keys``, sorted by ``order``, with block boundaries for skewed groups.

    Results may include an extra ``_block`` column, which lets chained calls share one shuffle.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: _BlockBoundaries | None = None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "OrderedGroups":
        """Sample the key and order columns of ``df`` to choose block boundaries.

        The boundaries are valid for any DataFrame with these columns, so a cheap scan can be
        sampled instead of a DataFrame that is expensive to compute.
        """
        keys, order = tuple(keys), tuple(order)
        hot_keys = find_hot_keys(df.dropna(subset=keys), keys)
        if hot_keys is None:
            return cls(keys, order)
        sort_keys_df = df.filter(hot_keys.is_hot).select(*keys, *order).dropna()
        # Hot keys span at most MAX_BLOCKS blocks, which bounds the size of the collected sample.
        samples = sorted(
            sort_keys_df.sample(
                min(1.0, SAMPLES_PER_BLOCK / hot_keys.block_rows), seed=2
            ).collect()
        )
        bounds = [row.asDict() for row in samples[::SAMPLES_PER_BLOCK]]
        bounds_array = from_json(
            lit(json.dumps(bounds, default=str)), ArrayType(sort_keys_df.schema)
        )
        return cls(
            keys,
            order,
            _BlockBoundaries(
                (*keys, *order), hot_keys.is_hot, bounds_array, len(bounds)
            ),
        )

    def subdivided(self, key: str) -> "OrderedGroups":
        """Split groups further into consecutive runs by ``key``, reusing the block boundaries."""
        return replace(self, keys=(*self.keys, key))

    def in_blocks(self, df: DataFrame) -> tuple[DataFrame, list[str]]:
        """Return the DataFrame and the columns that partition each group into bounded blocks."""
        if self.cuts is None:
            return df, list(self.keys)
        if BLOCK_COLUMN not in df.columns:
            df = self.cuts.number_blocks(df)
        return df, [*self.keys, BLOCK_COLUMN]

    def together(self, df: DataFrame) -> DataFrame:
        """Repartition by the keys unless skewed, like `skew.together` but without resampling."""
        return df if self.cuts else df.repartition(*self.keys)

    def arranged(self, df: DataFrame) -> DataFrame:
        """Repartition and sort early, so columns derived before the window are not shuffled."""
        df, partition_cols = self.in_blocks(df)
        shuffled_df = df.repartition(
            get_shuffle_parallelism(df.sparkSession), *partition_cols
        )
        return shuffled_df.sortWithinPartitions(*partition_cols, *self.order)

    def with_position(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add each row's zero-based position within its group."""
        return self._scan(
            df,
            output_col,
            within=lambda window: row_number().over(window).cast("bigint") - 1,
            summary=F.count("*"),
            across=lambda block_count, window: F.sum(block_count).over(
                _preceding_window(window)
            ),
            merge=lambda carry, local: coalesce(carry, lit(0)) + local,
        )

    def with_previous(
        self, df: DataFrame, output_col: str, columns: Sequence[str]
    ) -> DataFrame:
        """Add a struct of ``columns`` from the previous row, or null for a group's first row."""
        value = struct(*columns)
        return self._scan(
            df,
            output_col,
            within=lambda window: lag(value).over(window),
            summary=max_by(value, struct(*self.order)),
            across=lambda last_value, window: lag(last_value).over(window),
            merge=lambda carry, local: coalesce(local, carry),
        )

    def with_neighbours(
        self, df: DataFrame, output_col: str, columns: Sequence[str]
    ) -> DataFrame:
        """Add ``struct<position, before, after>`` with each row's position and adjacent rows.

        ``before`` and ``after`` are structs of ``columns``, or null at the group's boundaries.
        """
        value = struct(*columns)
        sort_key = struct(*self.order)

        def build_neighbours(position: Column, before: Column, after: Column) -> Column:
            return struct(
                position.alias("position"), before.alias("before"), after.alias("after")
            )

        return self._scan(
            df,
            output_col,
            within=lambda window: build_neighbours(
                row_number().over(window).cast("bigint") - 1,
                lag(value).over(window),
                lead(value).over(window),
            ),
            summary=struct(
                F.count("*").alias("size"),
                min_by(value, sort_key).alias("first"),
                max_by(value, sort_key).alias("last"),
            ),
            across=lambda block, window: build_neighbours(
                F.sum(block["size"]).over(_preceding_window(window)),
                lag(block["last"]).over(window),
                lead(block["first"]).over(window),
            ),
            merge=lambda carry, local: build_neighbours(
                coalesce(carry["position"], lit(0)) + local["position"],
                coalesce(local["before"], carry["before"]),
                coalesce(local["after"], carry["after"]),
            ),
        )

    def with_running_max(
        self, df: DataFrame, output_col: str, value: Column, *, include_own: bool
    ) -> DataFrame:
        """Add the running maximum of ``value`` within each group, ignoring nulls."""
        frame = _cumulative_window if include_own else _preceding_window
        return self._scan(
            df,
            output_col,
            within=lambda window: F.max(value).over(frame(window)),
            summary=F.max(value),
            across=lambda block_max, window: F.max(block_max).over(
                _preceding_window(window)
            ),
            merge=greatest,
        )

    def with_running_moments(
        self, df: DataFrame, output_col: str, value: Column, seed: Column | None = None
    ) -> DataFrame:
        """Add the running moments of each group's non-null values, including the current row.

        ``seed`` holds the moments of prior history on a group's first row, and must be null on
        all other rows.
        """

        def finalize_moments(local: Column) -> Column:
            moments = correct_constant_mean(local["moments"], value)
            return moments if seed is None else merge_moments(local["seed"], moments)

        def compute_local_moments(window: WindowSpec) -> Column:
            seed_fields = (
                []
                if seed is None
                else [first(seed).over(_cumulative_window(window)).alias("seed")]
            )
            return struct(
                window_moments(value, _cumulative_window(window)).alias("moments"),
                *seed_fields,
            )

        summary = aggregate_moments(value)
        return self._scan(
            df,
            output_col,
            compute_local_moments,
            summary=summary if seed is None else merge_moments(F.max(seed), summary),
            across=lambda block_moments, window: merge_all_moments(
                collect_list(block_moments).over(_preceding_window(window))
            ),
            merge=merge_moments,
            finish=finalize_moments,
        )

    def _scan(
        self,
        df: DataFrame,
        output_col: str,
        within: Callable[[WindowSpec], Column],
        summary: Column,
        across: Callable[[Column, WindowSpec], Column],
        merge: Callable[[Column, Column], Column],
        finish: Callable[[Column], Column] | None = None,
    ) -> DataFrame:
        """Run ``within`` per block and ``across`` over block summaries, then ``merge`` the results.

        Spark evaluates a window function once per reference, so logic that uses one more than
        once belongs in ``finish``, which is applied to the result of ``within``.
        """
        df, partition_cols = self.in_blocks(df)
        windowed_df = df.withColumn(
            output_col, within(Window.partitionBy(*partition_cols).orderBy(*self.order))
        )
        if finish is not None:
            windowed_df = windowed_df.withColumn(output_col, finish(col(output_col)))
        if self.cuts is None:
            return windowed_df
        block_summaries = (
            df.filter(self.cuts.oversized)
            .groupBy(*partition_cols)
            .agg(summary.alias("_summary"))
        )
        carry = across(
            col("_summary"), Window.partitionBy(*self.keys).orderBy(BLOCK_COLUMN)
        )
        # Safe to broadcast: one row per block, and the sample size bounds the number of blocks.
        carry_df = broadcast(
            block_summaries.select(*partition_cols, carry.alias("_carry"))
        )
        merged = merge(col("_carry"), col(output_col))
        return (
            windowed_df.join(carry_df, partition_cols, "left")
            .withColumn(output_col, merged)
            .drop("_carry")
        )
