"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All stages but
the last return the `documents` columns (doc_id, text, lang, source, n_chars) and pass through any extra
columns. See the operator docstrings for how nulls, duplicate rows and empty tables are handled.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.char_tagger import CharTagger
from daybook.llm.language_id import fit_language_model
from daybook.llm.line_dedup import remove_repeated_lines
from daybook.llm.near_duplicates import NearDuplicates
from daybook.llm.personal_data import find_personal_data
from daybook.llm.personal_data_examples import generate_synthetic_examples
from daybook.llm.queries import pack_for_training, read_table
from daybook.session import configure, materialize, scratch_tables


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled documents, drop those it rejects, and fill in missing `lang`."""
    accepted = (
        fit_language_model(docs)
        .identify(_wrap_original_row(spark, docs))
        .filter("NOT rejected")
    )
    return _unwrap_original_row(accepted, lang=F.coalesce("original.lang", "lang_pred"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate blocks of lines, keeping the first occurrence, and drop documents left blank as a result."""
    cleaned = remove_repeated_lines(_wrap_original_row(spark, docs))
    return _unwrap_with_text(
        cleaned.filter((F.col("removed_lines") == 0) | F.col("text").rlike(r"\S")),
        "text",
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster (80 percent overlap of five-word shingles)."""
    return _unwrap_original_row(
        NearDuplicates(shingle_words=5, threshold_percent=80).keep_one_of_each(
            _wrap_original_row(spark, docs)
        )
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII by replacing each detected address, number and secret key with its entity type."""
    return _unwrap_with_text(
        find_personal_data(
            _wrap_original_row(spark, docs),
            CharTagger.fit(generate_synthetic_examples(docs)),
        ),
        "masked",
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and return their chunks, with token ids, packed into training sequences."""
    return pack_for_training(docs)


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, writing each output to Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    with scratch_tables(spark) as checkpoint:
        for _, stage in STAGES[:-1]:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(STAGES[-1][1](spark, docs, sf_dir))


def _wrap_original_row(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest the row in an `original` struct so outputs cannot overwrite its columns."""
    configure(spark)
    return docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("original")
    )


def _unwrap_original_row(df: DataFrame, **overrides: Column) -> DataFrame:
    overrides.setdefault("text", F.col("text"))
    column_names = df.schema["original"].dataType.names
    return df.select(
        *(
            overrides.get(name, F.col("original")[name]).alias(name)
            for name in column_names
        )
    )


def _unwrap_with_text(df: DataFrame, text_column: str) -> DataFrame:
    return _unwrap_original_row(
        df,
        text=F.col(text_column),
        n_chars=F.coalesce(F.length(text_column).cast("long"), "original.n_chars"),
    )
