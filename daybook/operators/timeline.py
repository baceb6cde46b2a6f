"""Per-key window operations that stay parallel when keys are skewed.

A window partitioned by user sends all of a user's rows to one task, and AQE does not split window
partitions. A `Timeline` samples its input, range-partitions each hot key into consecutive slices of
similar size, runs the window per slice and corrects the results across slice boundaries:

* `neighbours` replicates each slice's boundary rows into the adjacent slices;
* the running aggregates carry over the totals of the preceding slices.

Sampling affects only the partitioning, never the result. Cut points use the full sort key, so a key
is split even if its timestamps are all equal or null.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from daybook.functions.rows import nulls_last_sort_key
from daybook.operators.frames import (
    with_column_evaluated_once,
    join_null_safe,
    with_count_below,
)
from daybook.session import cached, materialize

# Session config: keys with fewer rows than this are never split.
MIN_SLICE_ROWS_SETTING = "spark.daybook.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 100_000

# Approximate cap on the slice count; slices grow with the input to stay within it. This bounds the
# sample and both broadcast tables: the cut points and the per-slice running totals.
MAX_SLICES = 50_000
_SAMPLES_PER_SLICE = 16
_COPIES_PER_CHUNK = 100_000

_SLICE = "_slice"
_IS_CUT = "_is_cut"
_IS_LENT = "_is_lent"


class Timeline:
    """The distinct (keys, order_by) rows of a DataFrame, sorted within each key with nulls last.

    Results contain the key and sort columns, `copies` (the number of identical input rows) and
    internal columns prefixed with an underscore. Building a timeline scans `rows`, so an
    expensive input should be materialized first.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]):
        self._keys = list(keys)
        self._order = list(order_by)
        rows = rows.select(*keys, *order_by)
        cut_points = self._cut_points(rows)
        max_cuts, self._has_heavy_copies = None, False
        if cut_points is not None:
            summary = cut_points.selectExpr(
                "max(size(_cuts))", "bool_or(_drawn > size(_cuts))"
            )
            max_cuts, self._has_heavy_copies = summary.first()
        self._is_cut = max_cuts is not None
        if self._is_cut:
            self._sliced = self._assign_slices(
                rows, cut_points.drop("_drawn"), max_cuts
            )
        else:
            self._sliced = rows
        self._partition = [*keys, _IS_CUT, _SLICE] if self._is_cut else self._keys

    def distinct_rows(self) -> DataFrame:
        """Return the deduplicated rows, for use as input to the running aggregates."""
        return self._collapse(self._sliced)

    def neighbours(self, reach: int = 1, **offset_exprs: Column) -> DataFrame:
        """Add a column per `F.lag` or `F.lead` in `offset_exprs`. Offsets must not exceed `reach`."""
        rows = self._sliced
        if self._is_cut:
            rows = rows.withColumn(_IS_LENT, F.lit(False)).unionByName(
                self._lent_rows(reach)
            )
        window = self._window()
        rows = self._collapse(rows).withColumns(
            {name: expr.over(window) for name, expr in offset_exprs.items()}
        )
        return rows.filter(f"NOT {_IS_LENT}").drop(_IS_LENT) if self._is_cut else rows

    def running_sum(self, rows: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the running sum of a non-null `value`, including the current row, to the timeline's `rows`."""
        return self._running(
            rows,
            name,
            value,
            F.sum,
            lambda slice_sum, offset: slice_sum + F.zeroifnull(offset),
        )

    def running_min(
        self, rows: DataFrame, name: str, value: Column, backwards: bool = False
    ) -> DataFrame:
        """Add the running minimum of `value` up to each row, or from each row onwards if `backwards`."""
        return self._running(rows, name, value, F.min, F.least, backwards)

    def restore_copies(self, rows: DataFrame) -> DataFrame:
        """Restore duplicates by repeating each row `copies` times, with a 1-based index in `copy`."""
        chunks = rows.withColumn(
            "copy", F.expr(f"explode(sequence(1L, copies, {_COPIES_PER_CHUNK}L))")
        )
        if self._has_heavy_copies:
            # Use an explicit partition count, or AQE would coalesce the chunks while they are still tiny.
            num_partitions = int(
                rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
            )
            chunks = chunks.repartition(
                num_partitions, *self._keys, *self._order, "copy"
            )
        chunk_end = f"least(copies, copy + {_COPIES_PER_CHUNK - 1})"
        return chunks.withColumn(
            "copy", F.expr(f"explode(sequence(copy, {chunk_end}))")
        )

    def _cut_points(self, rows: DataFrame) -> DataFrame | None:
        """Return the sorted start points of each hot key's slices, or None if the input is small."""
        min_rows = int(
            rows.sparkSession.conf.get(
                MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS)
            )
        )
        rows_per_slice = max(min_rows, 1)
        samples_per_slice = min(_SAMPLES_PER_SLICE, rows_per_slice)
        with cached(rows.sample(samples_per_slice / rows_per_slice, seed=0)) as sample:
            # The sample also estimates the input size. Downsampling it produces larger slices.
            num_slices = sample.count() / samples_per_slice
            if num_slices <= 1:
                return None
            capped_sample = (
                sample.sample(MAX_SLICES / num_slices, seed=1)
                if num_slices > MAX_SLICES
                else sample
            )
            ranked = capped_sample.withColumn(
                "_place", F.expr(nulls_last_sort_key(self._order))
            ).withColumn(
                "_rank",
                F.row_number().over(Window.partitionBy(*self._keys).orderBy("_place")),
            )
            return materialize(
                ranked.filter(F.col("_rank") % samples_per_slice == 0)
                .groupBy(*self._keys)
                .agg(
                    F.sort_array(F.collect_set("_place")).alias("_cuts"),
                    F.count("*").alias("_drawn"),
                )
            )

    def _assign_slices(
        self, rows: DataFrame, cut_points: DataFrame, max_cuts: int
    ) -> DataFrame:
        """Assign each row a slice index: the number of cut points at or before it."""
        rows = join_null_safe(
            rows, F.broadcast(cut_points), self._keys, "left"
        ).selectExpr(
            "*",
            f"{nulls_last_sort_key(self._order)} AS _place",
            f"_cuts IS NOT NULL AS {_IS_CUT}",
        )
        rows = with_count_below(rows, _SLICE, "_cuts", "<= _place", max_cuts).drop(
            "_cuts", "_place"
        )
        # Stop the optimizer tracing this join key's lineage, which is exponential in the binary search depth.
        return with_column_evaluated_once(rows, _SLICE, F.col(_SLICE))

    def _collapse(self, rows: DataFrame) -> DataFrame:
        """Deduplicate rows, recording each row's count in `copies`.

        This usually shares the window's shuffle. If the sample found a row with enough duplicates to
        fill a slice, rows are pre-aggregated map-side instead, at the cost of a second shuffle.
        """
        if not self._has_heavy_copies:
            rows = rows.repartition(*self._partition)
        return rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))

    def _lent_rows(self, reach: int) -> DataFrame:
        """Replicate the first and last `reach` rows of each slice into the slices up to `reach` away.

        Each cut point is a row of the slice it starts, so no intermediate slice is empty.
        """
        hot_key_rows = self._sliced.filter(_IS_CUT)
        boundary_rows = (
            self._outermost_rows(hot_key_rows)
            if reach == 1
            else self._outer_rows(hot_key_rows, reach)
        )
        return boundary_rows.selectExpr(
            *self._keys,
            *self._order,
            _IS_CUT,
            f"{_SLICE} + _step AS {_SLICE}",
            f"true AS {_IS_LENT}",
        )

    def _outer_rows(self, rows: DataFrame, reach: int) -> DataFrame:
        """Return the first and last `reach` rows of each slice, once per target slice offset `_step`."""
        window = self._window()
        flagged = self._collapse(rows).withColumns(
            {
                "_is_head": F.lag("copies", reach).over(window).isNull(),
                "_is_tail": F.lead("copies", reach).over(window).isNull(),
            }
        )
        offsets = f"array_remove(sequence(IF(_is_head, -{reach}, 0), IF(_is_tail, {reach}, 0)), 0)"
        return flagged.filter("_is_head OR _is_tail").withColumn(
            "_step", F.expr(f"explode({offsets})")
        )

    def _outermost_rows(self, rows: DataFrame) -> DataFrame:
        """Compute `_outer_rows` for `reach=1` with an aggregate, avoiding a second shuffle of the hot keys."""
        sort_key = nulls_last_sort_key(self._order)
        bounds = rows.groupBy(*self._partition).agg(
            F.expr(f"map(-1, min({sort_key}), 1, max({sort_key})) AS _ends")
        )
        exploded = bounds.selectExpr(
            *self._partition, "explode(_ends) AS (_step, _end)"
        )
        return exploded.select(
            *self._partition, "_step", *(f"_end.{name}" for name in self._order)
        )

    def _window(self, backwards: bool = False) -> WindowSpec:
        direction = F.desc_nulls_first if backwards else F.asc_nulls_last
        return Window.partitionBy(*self._partition).orderBy(
            *map(direction, self._order)
        )

    def _running(
        self,
        rows: DataFrame,
        name: str,
        value: Column,
        aggregate: Callable[[Column | str], Column],
        combine: Callable[[Column, Column], Column],
        backwards: bool = False,
    ) -> DataFrame:
        slice_agg = aggregate(value).over(
            self._window(backwards).rowsBetween(Window.unboundedPreceding, 0)
        )
        if not self._is_cut:
            return rows.withColumn(name, slice_agg)
        slice_keys = [*self._keys, _SLICE]
        preceding_slices = (
            Window.partitionBy(*self._keys)
            .orderBy(F.desc(_SLICE) if backwards else F.asc(_SLICE))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        totals = (
            rows.filter(_IS_CUT)
            .groupBy(*slice_keys)
            .agg(aggregate(value).alias("_total"))
        )
        prefix_totals = totals.select(
            *slice_keys, aggregate("_total").over(preceding_slices).alias("_carried")
        )
        rows = join_null_safe(
            rows.withColumn(name, slice_agg),
            F.broadcast(prefix_totals),
            slice_keys,
            "left",
        )
        return rows.withColumn(name, combine(F.col(name), F.col("_carried"))).drop(
            "_carried"
        )
