"""Compare the pruned dot-product search with a brute-force matrix product."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from shelfwise.operators import vector_search
from shelfwise.operators.factor_model import AlsSettings, FactorModel
from shelfwise.operators.vector_search import approx_top_matches, top_matches
from tests.comparing import create_df

VECTOR_DIM = 4


def vectors(count, seed, distribution):
    """Generate random vectors, where the first third are duplicates and the last two are zero."""
    rng = np.random.default_rng(seed)
    values = rng.normal(size=(count, VECTOR_DIM))
    values[: count // 3] = values[0]
    if distribution == "unit":
        values /= np.linalg.norm(values, axis=1, keepdims=True)
    elif distribution == "opposed":
        values = np.abs(values) * (-1) ** seed
    else:
        values *= rng.lognormal(size=(count, 1))
    values[-2:] = 0
    return values.astype(np.float32)


def table(spark, values, id_col):
    return create_df(
        spark, list(enumerate(values.tolist())), f"{id_col} long, vector array<float>"
    )


def group_matches(matches_df):
    matches_by_query = {}
    for row in sorted(matches_df.collect(), key=lambda row: row["rank"]):
        matches_by_query.setdefault(row.query, []).append(row)
    return matches_by_query


@pytest.mark.parametrize("head_size", [20, 1_000])
@pytest.mark.parametrize("shape", ["spread", "unit", "opposed"])
def test_exact_search_matches_brute_force(spark, monkeypatch, shape, head_size):
    monkeypatch.setattr(vector_search, "HEAD_SIZE", head_size)
    monkeypatch.setattr(vector_search, "TARGETS_PER_CONE", 25)
    monkeypatch.setattr(vector_search, "CONES_PER_SPLIT", 4)
    monkeypatch.setattr(vector_search, "TILE_SIDE", 80)
    queries = vectors(150, 1, shape)
    targets = vectors(900, 2, shape)
    scores = queries.astype(float) @ targets.astype(float).T
    excluded_pairs = [(query, int(scores[query].argmax())) for query in range(60, 150)]
    excluded_pairs += [(0, target) for target in range(897)] + [
        (1, target) for target in range(900)
    ]
    exclude_df = create_df(spark, excluded_pairs, "query long, target long")
    scores[tuple(zip(*excluded_pairs))] = -np.inf

    input_dfs = table(spark, queries, "query"), table(spark, targets, "target")
    matches_by_query = group_matches(top_matches(*input_dfs, VECTOR_DIM, 5, exclude_df))

    for query, row in enumerate(scores):
        expected, actual = np.sort(row[np.isfinite(row)])[::-1][
            :5
        ], matches_by_query.get(query, [])
        assert [match["rank"] for match in actual] == list(range(1, len(expected) + 1))
        assert len({match.target for match in actual}) == len(expected)
        assert [match.score for match in actual] == pytest.approx(expected, abs=1e-5)
        assert [row[match.target] for match in actual] == pytest.approx(
            expected, abs=1e-5
        )


def test_similar_books_are_exact_when_catalog_exceeds_head_size(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "HEAD_SIZE", 20)
    values = vectors(60, 2, "unit")
    books_df = table(spark, values, "item_id")
    model = FactorModel(
        books_df.toDF("user_id", "vector"), books_df, AlsSettings(VECTOR_DIM)
    )
    matches_by_book = group_matches(
        model.similar_books(3).withColumnRenamed("item_id", "query")
    )
    for book, cosines in enumerate(values @ values.T):
        expected = np.sort(np.delete(cosines, book))[::-1][:3]
        assert [match.similarity for match in matches_by_book[book]] == pytest.approx(
            expected, abs=1e-5
        )


def test_cone_size_is_bounded_with_duplicate_vectors(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "TARGETS_PER_CONE", 10)
    monkeypatch.setattr(vector_search, "CONES_PER_SPLIT", 8)
    targets_df = table(spark, vectors(3_000, 2, "unit"), "target").withColumn(
        "length", lit(1.0)
    )
    members_df, levels = vector_search.group_into_cones(targets_df)
    cone_sizes = [row["count"] for row in members_df.groupBy("cone").count().collect()]
    assert len(levels) > 1 and sum(cone_sizes) == 3_000 and max(cone_sizes) <= 80


def test_large_exclusion_list_adds_no_extra_rows():
    values = np.arange(50_000, dtype=float)
    targets = pa.table(
        {"target": values, "vector": values[:, None].tolist(), "length": values}
    )
    query = {
        "query": [1],
        "vector": [[1.0]],
        "floor": [-np.inf],
        "banned": [values[10_000:]],
    }
    matches = vector_search.best_matches(pa.table(query), targets, 10)
    assert matches["target"].to_pylist() == list(range(9_999, 9_989, -1))


@pytest.mark.parametrize("shape", ["spread", "unit"])
def test_approx_search_expands_candidates_until_recall_is_high(spark, shape):
    queries = vectors(2_000, 1, shape)
    targets = vectors(3_000, 2, shape)
    input_dfs = table(spark, queries, "query"), table(spark, targets, "target")
    matches = approx_top_matches(*input_dfs, VECTOR_DIM, 10).collect()
    tenth_best_scores = np.sort(queries @ targets.T, axis=1)[:, -10]
    assert len(matches) == 10 * len(queries)
    assert (
        np.mean(
            [match.score >= tenth_best_scores[match.query] - 1e-3 for match in matches]
        )
        > 0.95
    )
