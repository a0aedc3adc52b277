"""Tests for the corpus pipeline, with one test case per stage. The credential is fake."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.comparing import assert_rows_equal, to_pandas
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.llm.test_packing import assert_full_windows, encode_texts

BENCHMARK_TEXT = generate_text(99, 30)
SAMPLE_DOCUMENTS = [
    (1, generate_text(1, 2000)),
    (2, generate_text(1, 2000).upper()),
    (3, generate_text(1, 2000) + "\nHome | Help | Log in"),
    (4, " | ".join(generate_text(4, 100).split())),
    (5, f"{generate_text(5, 80)} {BENCHMARK_TEXT}"),
    (6, f"{generate_text(6, 80)} password = abcd1234efgh is mine."),
]


@pytest.fixture
def data_dir(tmp_path):
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_TEXT]}),
        tmp_path / "benchmark.parquet",
    )
    return str(tmp_path)


def test_each_stage_removes_only_expected_documents(spark, data_dir):
    docs = documents(spark, SAMPLE_DOCUMENTS + make_edge_case_rows())
    expected_ids_by_stage = [
        [1, 2, 3, 5, 6, None, 906, 906, 906, 909],
        [1, 5, 6, None, 906, 906, 909],
        [1, 6, None, 906, 906, 909],
        [1, 6, None, 906, 906, 909],
    ]
    for (name, stage), doc_ids in zip(
        corpus_pipeline.STAGES[:-1], expected_ids_by_stage, strict=True
    ):
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        input_docs = docs
        docs = spark.read.parquet(f"{data_dir}/{name}")
        assert docs.dtypes == input_docs.dtypes
        assert_rows_equal(
            docs["doc_id", "key"], [(doc_id, "extra") for doc_id in doc_ids]
        )


def test_pipeline_packs_cleaned_texts(spark, data_dir):
    documents(spark, SAMPLE_DOCUMENTS).write.parquet(f"{data_dir}/documents.parquet")
    chunks = to_pandas(corpus_pipeline.run(spark, data_dir))
    assert_full_windows(chunks, 4096)
    expected = encode_texts(
        [generate_text(1, 2000), f"{generate_text(6, 80)} [SECRET] is mine."]
    )
    packed = chunks.sort_values("start").groupby("doc_id").ids.agg(b"".join)
    assert [memoryview(ids).cast("I").tolist() for ids in packed] == expected


def test_empty_input(spark, data_dir):
    documents(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).isEmpty()
