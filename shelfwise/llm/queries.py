"""Predefined reports on the ``documents``, ``pages`` and ``benchmark`` tables in a data directory.

Each report applies one operator to a full table and summarizes the resulting texts, spans or files
as digests that are cheap to store and compare between runs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from shelfwise.llm.capture_index import merge_capture_index
from shelfwise.llm.decontamination import find_contamination
from shelfwise.llm.documents import (
    read_corpus,
    read_corpus_repartitioned,
    text_or_empty,
)
from shelfwise.llm.identifiers import PII_KINDS
from shelfwise.llm.language_model import score_documents
from shelfwise.llm.licenses import find_licenses
from shelfwise.llm.packing import pack_documents
from shelfwise.llm.personal_data import find_personal_data
from shelfwise.llm.quality import evaluate_quality
from shelfwise.llm.secret_scan import GENERIC_RULES, find_secrets
from shelfwise.llm.sharding import shuffle_into_shards
from shelfwise.llm.simhash import find_near_duplicates
from shelfwise.llm.spans import format_spans
from shelfwise.llm.warc import read_archives, write_archives
from shelfwise.storage.scratch import scratch_path

N_SHARDS = 40
ROW_OVERHEAD_BYTES = 16


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text statistics, removed line counts and whether it is kept."""
    verdicts = evaluate_quality(read_corpus_repartitioned(spark, data_dir, "documents"))
    return verdicts.withColumn("clean_chars", length("clean_text")).drop("clean_text")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items they match."""
    docs = read_corpus_repartitioned(spark, data_dir, "documents")
    return find_contamination(docs, read_corpus(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def shard_placements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's shard and slot after a uniform shuffle into equal-row-count shards."""
    sharded = shuffle_into_shards(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text"),
        N_SHARDS,
        is_stored=True,
    )
    text_bytes = text_or_empty(sharded).cast("binary")
    return sharded.select(
        "doc_id",
        (length(text_bytes).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash and the smallest id in its near-duplicate group."""
    groups = find_near_duplicates(
        read_corpus_repartitioned(spark, data_dir, "documents")
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def archived_captures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC archives, read them back and merge them into one capture index."""
    archive_dir = output_dir or scratch_path(spark, "archives")
    write_archives(read_corpus_repartitioned(spark, data_dir, "pages"), archive_dir)
    return merge_capture_index(
        read_archives(spark, archive_dir, payloads=False)
    ).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "date",
        "position",
        "capture_number",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's validated PII counts by kind, and all spans including discovered ones."""
    detections = find_personal_data(
        read_corpus_repartitioned(spark, data_dir, "documents")
    )
    return _build_span_report(
        detections, PII_KINDS, F.filter("spans", lambda span: span.is_seed)
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the known licenses declared in each document."""
    return find_licenses(
        read_corpus_repartitioned(spark, data_dir, "documents")
    ).select(
        "doc_id",
        size("licenses").cast("long").alias("n_licenses"),
        array_join("licenses", ",").alias("licenses"),
        "scope",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the document pieces packed into training sequences, each stratified by source."""
    return build_piece_report(
        pack_documents(read_corpus_repartitioned(spark, data_dir, "documents"))
    ).drop("ids")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret counts per generic rule, and all spans including known formats."""
    kinds = [rule.kind for rule in GENERIC_RULES]
    detections = find_secrets(read_corpus_repartitioned(spark, data_dir, "documents"))
    return _build_span_report(
        detections, kinds, F.filter("spans", lambda span: span.kind.isin(*kinds))
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's score and perplexity under a leave-one-document-out trigram model."""
    count_columns = ("n_unknown", "n_by_unigram", "n_by_bigram", "n_by_trigram")
    return score_documents(
        read_corpus_repartitioned(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_words",
        "log10_score",
        "perplexity",
        *(col("n_matched")[n].alias(name) for n, name in enumerate(count_columns)),
    )


def build_piece_report(pieces: DataFrame) -> DataFrame:
    """Return the pieces from ``pack_documents`` with a checksum of their token ids."""
    checksum = crc32("ids").alias("ids_crc32")
    doc_columns = ("doc_id", "start", "length", checksum, "doc_tokens")
    return pieces.select(*doc_columns, "sequence_id", "offset", "source", "ids")


def _build_span_report(
    detections: DataFrame, kinds: Sequence[str], base_spans: Column
) -> DataFrame:
    def count_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span.kind == kind)).cast("long")

    return detections.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
