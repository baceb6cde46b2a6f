"""Queries that apply each corpus operator to a full snapshot table. Each takes `(spark, data_dir)`.

The tables are `documents` (doc_id, text, lang, source, n_chars), `embeddings` (vec_id, embedding, label)
and `pages` (page_id, url, html). Vocabularies are read from the directory set in TOKENIZER_DIR.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm import warc
from daybook.llm.byte_bpe import ByteBpe
from daybook.llm.char_tagger import CharTagger
from daybook.llm.digest_index import DigestIndex
from daybook.llm.language_id import fit_language_model
from daybook.llm.licenses import scan_licenses
from daybook.llm.line_dedup import remove_repeated_lines
from daybook.llm.near_duplicates import NearDuplicates
from daybook.llm.neighbour_descent import NeighbourDescent
from daybook.llm.packing import pack_documents
from daybook.llm.personal_data import PATTERNS, find_personal_data
from daybook.llm.personal_data_examples import generate_synthetic_examples
from daybook.session import configure, new_scratch_folder


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a snapshot table from Parquet."""
    return configure(spark).read.parquet(f"{data_dir}/{table_name}.parquet")


def pack_for_training(documents: DataFrame) -> DataFrame:
    """Pack documents into 2048-token sequences using the word-level vocabulary and end-of-document id 1."""
    return pack_documents(
        documents,
        _tokenizer_path("word_bpe_49k.json"),
        end_id=1,
        capacity=2048,
        by_word=True,
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and group, linking same-label vectors with cosine similarity >= 0.93."""
    return NeighbourDescent(threshold=0.93).groups(
        read_table(spark, data_dir, "embeddings")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's group, linking documents that share at least 80% of their four-word shingles."""
    return NearDuplicates(shingle_words=4, threshold_percent=80).groups(
        read_table(spark, data_dir, "documents")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained without the 25% `held_out` split."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    model = fit_language_model(documents.filter("NOT held_out"))
    return model.identify(documents).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licences, the matching sentences and the most restrictive category."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.select("doc_id", "licenses", "license_category", "license_sentences")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines seen earlier in the corpus, returning each document's cleaned text and removed runs."""
    cleaned = remove_repeated_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "text", "removed_lines", "removed_runs")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece with a checksum of its token ids and its position in a training sequence."""
    pieces = pack_for_training(read_table(spark, data_dir, "documents"))
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count and digests of its token ids and decoded text."""
    tokenizer = ByteBpe.from_file(_tokenizer_path("byte_bpe_50k.tiktoken"))
    decoded = tokenizer.decode(
        tokenizer.encode(read_table(spark, data_dir, "documents"))
    )
    digests = F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(
        "decoded", 256
    ).alias("decoded_sha256")
    return decoded.select("doc_id", "n_tokens", *digests)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical one among its exact duplicates, ignoring whitespace differences."""
    documents = read_table(spark, data_dir, "documents")
    indexed = DigestIndex(spark, new_scratch_folder(spark)).add(documents)
    return indexed.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise PII per document: counts and a digest of pattern matches, plus all spans including learned ones."""
    documents = read_table(spark, data_dir, "documents")
    findings = find_personal_data(
        documents, CharTagger.fit(generate_synthetic_examples(documents))
    )
    pattern_spans = F.filter("spans", lambda span: ~span["learned"])

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter(pattern_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return findings.select(
        "doc_id",
        *map(count_matches, PATTERNS),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        (F.size("spans") - F.size(pattern_spans)).cast("long").alias("n_learned"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip pages through normalised WARC archives, which store duplicate payloads as revisit records."""
    scratch_dir = new_scratch_folder(spark)
    manifest = warc.write_archives(
        read_table(spark, data_dir, "pages"), f"{scratch_dir}/whole"
    )
    warc.normalise_archives(
        manifest, f"{scratch_dir}/indexed", warc.plan_revisits(manifest)
    )
    records = warc.read_records(warc.read_index(spark, f"{scratch_dir}/indexed"))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _tokenizer_path(filename: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)
