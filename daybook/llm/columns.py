"""Column expression helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings and invalid UTF-8 bytes by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` only once regardless of how often it is referenced."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def is_sampled(fraction: Column | float) -> Column:
    """Return a predicate that samples about `fraction` of `text` values by hash, regardless of row order or partitioning."""
    return F.pmod(F.xxhash64("text"), F.lit(2**52)) / 2**52 < fraction


def excerpt(max_chars: int) -> Column:
    """Return up to `max_chars` characters of `text`, starting at an offset derived from its hash."""
    start = F.pmod(
        F.hash("text"), F.greatest(F.length("text") - max_chars, F.lit(0)) + 1
    )
    return F.substring("text", start + 1, max_chars)


def quote_identifier(name: str) -> str:
    """Quote a column name with backticks so it can contain dots and spaces."""
    return "`" + name.replace("`", "``") + "`"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand the fields of `struct_col` into columns, replacing input columns with the same names.

    The struct is expanded by a generator expression, so downstream filters on its fields do not recompute it.
    """
    fields = F.inline(F.array(struct_col))
    field_names = {name.lower() for name in df.select(fields).columns}
    return df.select(
        *(
            quote_identifier(name)
            for name in df.columns
            if name.lower() not in field_names
        ),
        fields
    )
