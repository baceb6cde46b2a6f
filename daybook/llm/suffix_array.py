"""Distributed suffix array over many symbol sequences, with longest-common-prefix (LCP) intervals.

Prefix doubling, at four doublings per pass, ranks the suffixes by their first 16, 256, 4096, ... symbols.
Each level range-sorts only the distinct prefixes, so even a prefix shared by a third of all suffixes is
a single row. The levels are retained and traversed top-down to compute each interval's depth digit by digit.
Construction and traversal each take one step per hexadecimal digit of the longest repeat's length.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.operators.frames import join_null_safe
from daybook.session import MaterializeFn

# Each pass costs several shuffles and a materialized table regardless of row count; more parts mean wider rows.
_PARTS = 16
# Maximum number of adjacent prefixes per window partition, even when many share their leading parts.
_WINDOW_ROWS = 4096


class SuffixArray(NamedTuple):
    """Ranked suffixes. Equal suffixes from different sequences share a rank, and ranks are not contiguous.

    `suffixes` holds each `position`, its `rank`, its `remaining` length and the `first` position with that
    rank. `levels[k]` holds each distinct prefix of 16 ** (k + 1) symbols: its `rank`, its `first` position and
    its 16 `parts` (fewer at the end of a sequence). Parts are ranks from the level below, or symbols at level 0.
    """

    suffixes: DataFrame
    levels: list[DataFrame]

    @classmethod
    def build(cls, symbols: DataFrame, hold: MaterializeFn) -> "SuffixArray":
        """Build the array from `symbols` (position, symbol, remaining); each sequence has consecutive positions.

        `remaining` is the number of symbols from a position to the end of its sequence.
        """
        blocks = _build_blocks(symbols, "symbol", 1)
        levels = []
        while True:
            prefix_length = _PARTS ** (len(levels) + 1)
            may_split = (F.count("*") > 1) & (F.max("remaining") > prefix_length)
            prefixes = blocks.groupBy("parts").agg(
                F.min("position").alias("first"), may_split.alias("may_split")
            )
            levels.append(
                hold(
                    prefixes.orderBy("parts").withColumn(
                        "rank", F.monotonically_increasing_id()
                    )
                )
            )
            ranked = blocks.join(levels[-1], "parts").select(
                "position", "remaining", "rank", "first"
            )
            if levels[-1].filter("may_split").isEmpty():
                return cls(ranked, levels)
            blocks = hold(_build_blocks(ranked, "rank", prefix_length))

    def intervals(self, hold: MaterializeFn) -> DataFrame:
        """Return all but the earliest branch of each LCP interval, whose suffixes diverge after `depth` symbols.

        `earliest` is the minimum position in the interval, and `first` is the minimum in one of its other
        branches. During the top-down traversal, a branch is identified by the `rank` of the block after the
        common prefix, or by null if it ends there. Branches whose blocks share leading parts (the stem) are
        adjacent in the array: they form a child interval, deeper by the stem's length, that splits on the next part.
        """
        branches = None
        root_interval = {"earliest": F.lit(-1).cast("long"), "depth": F.lit(0)}
        keys = ["earliest", "depth", "stem"]
        for level_index, level in reversed(list(enumerate(self.levels))):
            if branches is None:
                blocks = _find_branch_points(level).withColumns(root_interval)
            else:
                branches = (
                    level.withColumns(root_interval)
                    .select(branches.columns)
                    .union(branches)
                )
                blocks = branches.join(
                    _find_branch_points(level).drop("first"), "rank", "left"
                )
            splits = blocks.withColumn(
                "fork", F.explode(F.coalesce("forks", F.array(F.lit(0))))
            ).selectExpr(
                "earliest",
                f"depth + fork * {_PARTS**level_index} AS depth",
                "coalesce(slice(parts, 1, fork), array()) AS stem",
                "get(parts, fork) AS rank",
                "first",
            )
            merged = (
                splits.filter("depth > 0")
                .groupBy(*keys, "rank")
                .agg(F.min("first").alias("first"))
            )
            stems = merged.groupBy(keys).agg(
                F.min("first").alias("least"), F.count("*").alias("n")
            )
            # As in `join_skewed_lookup`, a skewed stem can be split. Without the filter, both join sides would
            # share the shuffle of `merged`.
            child_branches = join_null_safe(
                merged, stems.filter("n > 1"), keys, "inner"
            )
            child_branches = child_branches.selectExpr(
                "least AS earliest", "depth", "rank", "first"
            )
            branches = hold(child_branches) if level_index else child_branches
        return branches.filter("first > earliest").drop("rank")

    def later_copies(self, hold: MaterializeFn) -> DataFrame:
        """Return the maximal spans (position, length) that also occur at an earlier position.

        The match length at a position is the depth of the deepest interval in which it is not the
        earliest. Among spans with the same end position, the longest contains the others.
        """
        full_matches = self.suffixes.filter("position > first").selectExpr(
            "position", "remaining AS length"
        )
        partial_matches = self.intervals(hold).select("first", "depth")
        by_end = full_matches.union(partial_matches).groupBy(
            (F.col("position") + F.col("length")).alias("end")
        )
        return by_end.agg(
            F.min("position").alias("position"), F.max("length").alias("length")
        ).drop("end")


def _build_blocks(suffixes: DataFrame, part_column: str, width: int) -> DataFrame:
    """Return each `position` with its `remaining` length and next `parts`, each covering `width` symbols."""
    stride_window = Window.partitionBy(
        F.col("position") + F.col("remaining"), F.col("remaining") % width
    )
    parts = F.collect_list(part_column).over(
        stride_window.orderBy("position").rowsBetween(0, _PARTS - 1)
    )
    return suffixes.select("position", "remaining", parts.alias("parts"))


def _find_branch_points(level: DataFrame) -> DataFrame:
    """Return each prefix's `rank`, `first`, `parts` and `forks`: part offsets where it may diverge from another.

    Prefixes with the same leading parts branch only where two adjacent ones do, and a prefix's longest match
    is always with a neighbour. At a window boundary one neighbour is unknown, so every offset is a candidate.
    """

    def common_prefix_length(other: Column) -> Column:
        return (
            F.array_position(
                F.zip_with("parts", other, lambda a, b: a.eqNullSafe(b)), False
            )
            - 1
        ).cast("int")

    window_id = F.expr(f"rank DIV {_WINDOW_ROWS}").alias("window")
    rank_window = Window.partitionBy("window").orderBy("rank")
    level = level.select("rank", "first", "parts", window_id).withColumns(
        {
            "before": common_prefix_length(F.lag("parts").over(rank_window)),
            "after": common_prefix_length(F.lead("parts").over(rank_window)),
        }
    )
    at_boundary = F.isnull("before") | F.isnull("after")
    fork_bit = F.when(at_boundary, -1).otherwise(F.expr("shiftleft(1, before)"))
    forks_sql = (
        "filter(sequence(0, most), fork -> bit_get(fork_bits, fork) = 1) AS forks"
    )
    return level.withColumns(
        {
            "fork_bits": F.bit_or(fork_bit).over(
                Window.partitionBy("window", F.col("parts")[0])
            ),
            "most": F.when(at_boundary, F.size("parts")).otherwise(
                F.greatest("before", "after")
            ),
        }
    ).selectExpr("rank", "first", "parts", forks_sql)
