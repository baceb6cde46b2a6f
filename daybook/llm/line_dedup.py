"""Removal of repeated runs of lines across a corpus, in built-in functions only.

Lines become 128-bit ids. A line that occurs once can be in no repeat, so such lines cut the documents
into stretches, and only the first of equal stretches enters the suffix array. Its intervals give the
maximal runs that occurred before. Short runs are also counted, which tells boilerplate from chance matches.
Texts are shuffled once, to meet the runs that they lose.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm.columns import let, with_struct_fields
from daybook.llm.suffix_array import SuffixArray
from daybook.operators.frames import join_skewed_lookup
from daybook.session import MaterializeFn, make_coalescer, materialize, scratch_tables

_WORD_CHAR_PATTERN = r"[\p{L}\p{N}]"
_MULTI_WORD_PATTERN = rf"(?s){_WORD_CHAR_PATTERN}.*\s.*{_WORD_CHAR_PATTERN}"
_LINES_PER_TASK = 250_000


def remove_repeated_lines(
    documents: DataFrame,
    min_run_chars: int = 30,
    min_copies: int = 20,
    lone_word_share: float = 0.01,
) -> DataFrame:
    """Delete from `documents` (doc_id, text) every maximal run of whole lines that occurred before.

    Lines are compared exactly, and "before" goes by `doc_id`, then by line, so a document's repeats of
    itself go too. A run stays only if it may be a chance match: its lines have fewer than `min_run_chars`
    characters together and hold no boilerplate. Boilerplate is a line or run of several words that occurs
    `min_copies` times or more in the corpus. A lone word recurs by chance more often, so its copies must
    also number `lone_word_share` of the documents. Words are parted by white space and hold a letter or digit.

    Every row comes back with `text` replaced, `removed_lines` and `removed_runs` (first line from 0,
    number of lines), in place of columns of those names. Null and empty texts stay as they are; a full
    copy becomes empty. Null ids come first. Rows equal in id and text are one document and get the same
    result; other rows that share an id go by a hash of their text. No rows give none.
    """
    with scratch_tables(documents.sparkSession) as store:
        lines = store(_number_lines(documents))
        gather = make_coalescer(documents.sparkSession, lines.count() / _LINES_PER_TASK)

        def hold(rows: DataFrame) -> DataFrame:
            return store(gather(rows))

        boilerplate = _find_boilerplate(
            hold(_extract_short_runs(documents, min_run_chars)),
            min_copies,
            lone_word_share,
        )
        runs = F.sort_array(
            F.collect_list(F.struct("first_line", "n_lines", "has_boilerplate"))
        ).alias("runs")
        repeats = materialize(
            gather(
                _flag_boilerplate_runs(_find_repeated_runs(lines, hold), boilerplate)
                .groupBy("document")
                .agg(runs)
            )
        )

    # The joined column borrows an output's name, which no other input column can then have.
    repeats = repeats.select(F.struct("document", "runs").alias("removed_runs"))
    joined = documents.drop("removed_runs").join(
        repeats, _document_key() == F.col("removed_runs.document"), "left"
    )
    runs = F.coalesce("removed_runs.runs", F.array())
    return with_struct_fields(
        joined,
        let(
            F.split("text", "\n"),
            lambda lines: _remove_runs(lines, runs, min_run_chars),
        ),
    )


def _document_key() -> Column:
    return F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash"))


def _number_lines(documents: DataFrame) -> DataFrame:
    """Each `line` of each `document`, with a `digest` of its content and a `number` that no other row has."""
    lines = documents.select(
        _document_key().alias("document"), F.split("text", "\n").alias("lines")
    )
    lines = lines.select("document", F.posexplode("lines").alias("line", "content"))
    lines = lines.select("document", "line", F.unhex(F.md5("content")).alias("digest"))
    return lines.withColumn("number", F.monotonically_increasing_id())


def _find_repeated_runs(lines: DataFrame, hold: MaterializeFn) -> DataFrame:
    """Every maximal run that occurred before, however short: `document`, `first_line` and `n_lines`."""
    stretches = hold(_find_candidate_runs(lines))
    earliest = stretches.groupBy("symbols").agg(
        F.min(F.struct("document", "first_line")).alias("place")
    )

    # Positions rise in corpus order, so the least position of an interval is the earliest copy.
    symbols = hold(
        earliest.select("place.*", "symbols")
        .orderBy("document", "first_line")
        .selectExpr(
            "document",
            "first_line",
            "size(symbols) AS size",
            "posexplode(symbols) AS (at, symbol)",
        )
        .selectExpr(
            "document", "first_line + at AS line", "symbol", "size - at AS remaining"
        )
        .withColumn("position", F.monotonically_increasing_id())
    )
    entered = symbols.selectExpr("document", "line AS first_line")
    copies = stretches.selectExpr("document", "first_line", "size(symbols) AS n_lines")
    copies = copies.join(entered, ["document", "first_line"], "left_anti")
    runs = SuffixArray.build(symbols, hold).later_copies(hold)
    return copies.union(
        runs.join(symbols, "position").select("document", "line", "length")
    )


def _find_candidate_runs(lines: DataFrame) -> DataFrame:
    """The maximal runs of `lines` that each occur more than once: `document`, `first_line` and `symbols`."""
    # The number of one of its copies stands for a line, which keeps the suffix array's lists of symbols narrow.
    counted = lines.groupBy("digest").agg(
        F.min("number").alias("symbol"), F.count("*").alias("copies")
    )
    repeated = counted.filter("copies > 1").drop("copies")

    gaps_before = F.col("line") - F.row_number().over(
        Window.partitionBy("document").orderBy("line")
    )
    in_order = F.sort_array(F.collect_list(F.struct("line", "symbol")))
    return (
        join_skewed_lookup(lines, repeated, ["digest"])
        .select("document", "line", "symbol")
        .distinct()
        .withColumn("stretch", gaps_before)
        .groupBy("document", "stretch")
        .agg(F.min("line").alias("first_line"), in_order["symbol"].alias("symbols"))
        .drop("stretch")
    )


def _extract_short_runs(documents: DataFrame, min_run_chars: int) -> DataFrame:
    """Each `document` with its short `runs` from a line with words to that same line, or to the next such line.

    Longer ones need no count: any run of several words holds one of these that is at least as frequent.
    """

    def listed(lines: Column) -> Column:
        def run(first: Column, last: Column) -> Column:
            content = F.array_join(F.slice(lines, first + 1, last - first + 1), "\n")
            fields = F.struct(
                first.alias("first_line"),
                last.alias("last_line"),
                content.alias("content"),
            )
            return F.when(F.length(content) - (last - first) < min_run_chars, fields)

        def from_each(places: Column) -> Column:
            pairs = F.transform(
                places, lambda line, at: run(line, F.get(places, at + 1))
            )
            return F.array_compact(
                F.concat(F.transform(places, lambda line: run(line, line)), pairs)
            )

        def is_short_with_words(line: Column) -> Column:
            return (F.length(lines[line]) < min_run_chars) & lines[line].rlike(
                _WORD_CHAR_PATTERN
            )

        return let(
            F.filter(F.transform(lines, lambda _, line: line), is_short_with_words),
            from_each,
        )

    return documents.select(
        _document_key().alias("document"),
        let(F.split("text", "\n"), listed).alias("runs"),
    ).distinct()


def _find_boilerplate(
    short_runs: DataFrame, min_copies: int, lone_word_share: float
) -> DataFrame:
    """Every copy of a short run that is too frequent for chance: `document`, `first_line` and `last_line`."""
    lone_word_copies = max(min_copies, lone_word_share * short_runs.count())
    needed = F.when(F.col("content").rlike(_MULTI_WORD_PATTERN), min_copies).otherwise(
        lone_word_copies
    )
    runs = short_runs.select("document", F.inline("runs"))
    frequent = (
        runs.groupBy("content")
        .count()
        .filter(F.col("count") >= needed)
        .select("content")
    )
    return join_skewed_lookup(runs, frequent, ["content"]).drop("content")


def _flag_boilerplate_runs(runs: DataFrame, boilerplate: DataFrame) -> DataFrame:
    """The `runs` with `has_boilerplate`: whether some boilerplate both starts and ends within them."""
    onwards = Window.partitionBy("document").orderBy(F.desc("first_line"))
    ends_within = F.min("last_line").over(onwards) < F.col("first_line") + F.col(
        "n_lines"
    )
    both = runs.unionByName(boilerplate, allowMissingColumns=True)
    return both.withColumn("has_boilerplate", ends_within.eqNullSafe(True)).filter(
        "last_line IS NULL"
    )


def _remove_runs(lines: Column, runs: Column, min_run_chars: int) -> Column:
    """The output fields for one document's `lines`, given all its repeated `runs`."""

    def is_long(run: Column) -> Column:
        return (
            F.length(
                F.array_join(F.slice(lines, run["first_line"] + 1, run["n_lines"]), "")
            )
            >= min_run_chars
        )

    def numbers(run: Column) -> Column:
        return F.sequence(run["first_line"], run["first_line"] + run["n_lines"] - 1)

    def fields(removed: Column) -> Column:
        gone = F.array_distinct(F.flatten(F.transform(removed, numbers)))
        kept = F.transform(
            F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone),
            lambda line: lines[line],
        )
        return F.struct(
            F.array_join(kept, "\n").alias("text"),
            F.size(gone).cast("long").alias("removed_lines"),
            F.transform(removed, lambda run: run.dropFields("has_boilerplate")).alias(
                "removed_runs"
            ),
        )

    return let(
        F.filter(runs, lambda run: run["has_boilerplate"] | is_long(run)), fields
    )
