"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the data directory. All stages except
the last return the columns of ``documents``. See each stage's operator for how it handles null,
empty and duplicate rows; extra columns pass through until packing.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfwise.llm.decontamination import drop_contaminated
from shelfwise.llm.documents import read_corpus, read_corpus_repartitioned
from shelfwise.llm.packing import pack_documents
from shelfwise.llm.quality import filter_by_quality
from shelfwise.llm.queries import build_piece_report
from shelfwise.llm.secret_scan import redact_secrets
from shelfwise.llm.simhash import drop_near_duplicates
from shelfwise.storage.scratch import IterationCheckpointer


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove low-quality lines and drop short, repetitive or heavily filtered documents."""
    return filter_by_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every credential with a redaction marker."""
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the documents' token ids into pieces that fill complete training sequences."""
    return build_piece_report(pack_documents(docs))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("secret_scans", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each result to Parquet."""
    df = read_corpus_repartitioned(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer()
    for _, stage in STAGES:
        df = checkpointer.advance(stage(spark, df, sf_dir))
    return df
