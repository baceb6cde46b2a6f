"""Exact deduplication against a persistent index of text digests, using only built-in functions.

Texts are hashed map-side and never shuffled. The index is a Parquet table bucketed and sorted
by digest, so a batch of any size can be sort-merge joined to it without shuffling the index.
"""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.columns import text_or_empty
from daybook.operators.frames import join_skewed_lookup
from daybook.session import materialize
from daybook.sources import folders

# Matches any run of whitespace except a single space, which needs no replacement and is by far the most common.
_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def text_digest() -> Column:
    """Return the SHA-256 of `text` with each run of ASCII whitespace collapsed to one space. Null is treated as empty."""
    return F.unhex(
        F.sha2(F.regexp_replace(text_or_empty(), _WHITESPACE_PATTERN, " "), 256)
    )


class DigestIndex:
    """A persistent index mapping the digest of every text seen so far to the id of the retained document.

    `buckets` only applies to a new index and defaults to the session's shuffle partition count; choose it
    for the index's expected final size. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self._spark = spark
        path = folders.qualify_path(spark, path)
        self._table = f"digest_index_{hashlib.sha256(path.encode()).hexdigest()[:24]}"
        buckets = self._stored_buckets(f"{path}/layout", buckets)
        folders.make_folder(spark, f"{path}/entries")
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self._table} (digest BINARY, keep_id BIGINT) USING parquet
            CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION {{location}}""",
            location=f"{path}/entries",
        )

    def entries(self) -> DataFrame:
        """Return one row per indexed text, with columns `digest` and `keep_id`."""
        return self._spark.table(self._table)

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows whose `digest` is not in the index."""
        return df.join(self.entries().hint("merge"), "digest", "left_anti")

    def add(self, documents: DataFrame) -> DataFrame:
        """Index the new texts in `documents` (doc_id, text) and return a deduplication result for every row.

        Returns `doc_id`, `keep_id`, `group_size` (rows in this batch with the same text), `kept` and
        `digest`. Among duplicates, the lowest id from the earliest batch is retained, so the operation is
        idempotent: rerunning a batch, including after a failure, adds no duplicates and gives the same result.

        Null and empty texts are treated as equal. Duplicate rows are each counted and get the same result.
        A null id is retained only if no row with a non-null id has the same text. Other columns are
        ignored, and empty input produces empty output.
        """
        digests = materialize(
            documents.select(
                F.col("doc_id").cast("long"), text_digest().alias("digest")
            )
        )
        digest_groups = digests.groupBy("digest").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("group_size")
        )
        # Materialize so the anti-join against a small index is not pushed below the deduplicating aggregate.
        digest_groups = materialize(digest_groups)
        self.unseen(digest_groups).select("digest", "first_id").write.insertInto(
            self._table
        )

        keep_id_lookup = digest_groups.join(self.entries().hint("merge"), "digest")
        is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
        return join_skewed_lookup(digests, keep_id_lookup, ["digest"]).select(
            "doc_id", "keep_id", "group_size", is_kept, "digest"
        )

    def _stored_buckets(self, layout_path: str, requested_buckets: int | None) -> int:
        """Return the stored bucket count, writing it on first use because it cannot be inferred from the data files."""
        if not any(folders.list_folder(self._spark, layout_path)):
            requested_buckets = requested_buckets or int(
                self._spark.conf.get("spark.sql.shuffle.partitions")
            )
            self._spark.sql(
                "SELECT :wanted AS buckets", {"wanted": requested_buckets}
            ).write.mode("append").json(layout_path)
        return max(
            row.buckets
            for row in self._spark.read.schema("buckets INT")
            .json(layout_path)
            .collect()
        )
