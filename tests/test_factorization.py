"""Tests for the factorization queries against NumPy reference results and held-out ratings."""

import hashlib
import inspect
from functools import partial

import numpy as np
import pytest

from shelfwise.cli import get_all_queries
from shelfwise.concurrency import run_concurrently
from shelfwise.operators import als, clustering
from shelfwise.operators.clustering import cluster_users
from shelfwise.operators.factor_model import AlsSettings, FactorModel
from shelfwise.plans import factorization, inputs_sql, streams_sql
from shelfwise.plans.inputs import clean_log
from shelfwise.storage.outputs import OutputFolder
from shelfwise.storage.scratch import scratch_scope
from tests import small_site
from tests.comparing import assert_rows_equal, create_df, run_sql, settings, to_pandas
from tests.factor_checks import (
    assert_top_n_lists,
    solve_ridge,
    split_factors,
    rmse,
    query_to_pandas,
    stack_vectors,
    extract_vectors,
)


@pytest.fixture(scope="module", autouse=True)
def few_partitions(spark):
    """Use few shuffle partitions, since task startup dominates when training dozens of tiny models."""
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def run_all_queries(spark, data_dir, saved):
    """Return each factorization query's result by name, dropping its scratch tables afterwards."""

    def run_query(name):
        query = getattr(factorization, name)
        output_args = (
            [str(saved / name)]
            if "output_dir" in inspect.signature(query).parameters
            else []
        )
        with scratch_scope(spark):
            return to_pandas(query(spark, data_dir, *output_args))

    names = [name for name in get_all_queries() if hasattr(factorization, name)]
    return dict(
        zip(
            names,
            run_concurrently(spark, *[partial(run_query, name) for name in names]),
        )
    )


@pytest.fixture(scope="module")
def saved(tmp_path_factory):
    """Root directory for the tables that each query writes on the edge-case dataset."""
    return tmp_path_factory.mktemp("saved")


@pytest.fixture(scope="module")
def on_odd_site(spark, odd_dir, saved):
    return run_all_queries(spark, odd_dir, saved)


def load_saved_model(spark, model_dir):
    return FactorModel.load(OutputFolder(spark, str(model_dir)))


def collect_vectors(factor_model):
    return split_factors(to_pandas(factor_model.factors()))


@pytest.fixture(scope="module")
def model(on_odd_site):
    """User and book vectors for the edge-case dataset, identical across queries as training is seeded."""
    return split_factors(on_odd_site["als_factors"])


def assert_vectors_match(result, users, books):
    assert np.allclose(
        np.stack(result.user_vector), stack_vectors(users, result.user_id)
    )
    assert np.allclose(
        np.stack(result.item_vector), stack_vectors(books, result.item_id)
    )


def test_factors_fit_train_ratings(spark, sample_dir):
    factors = to_pandas(factorization.als_factors(spark, sample_dir))
    users, books = split_factors(factors)
    train = query_to_pandas(sample_dir, inputs_sql.TRAIN_LOG)
    for axis, axis_factors in factors.groupby("axis"):
        assert dict(zip(axis_factors.id, axis_factors.n_train)) == dict(
            train[f"{axis}_id"].value_counts()
        )
    assert rmse(train, users, books) < train.rating.std() / 2
    for user, user_ratings in train.groupby("user_id"):
        expected = solve_ridge(
            stack_vectors(books, user_ratings.item_id), user_ratings.rating
        )
        assert users[user] == pytest.approx(expected, abs=1e-3)


def test_implicit_factors_rank_rated_books_high(spark, sample_dir):
    users, books = split_factors(
        to_pandas(factorization.als_implicit_factors(spark, sample_dir))
    )
    cells = query_to_pandas(sample_dir, inputs_sql.TRAIN_LOG).drop_duplicates(
        ["user_id", "item_id"]
    )
    all_vectors = stack_vectors(books, books)
    percentile_ranks = []
    for user, user_cells in cells.groupby("user_id"):
        rated_vectors = stack_vectors(books, user_cells.item_id)
        lhs = (
            all_vectors.T @ all_vectors
            + 40 * rated_vectors.T @ rated_vectors
            + 0.01 * len(user_cells) * np.eye(5)
        )
        assert users[user] == pytest.approx(
            np.linalg.solve(lhs, 41 * rated_vectors.sum(0)), abs=1e-3
        )
        percentile_ranks += [
            np.mean(all_vectors @ users[user] < score)
            for score in rated_vectors @ users[user]
        ]
    assert np.mean(percentile_ranks) > 0.65


def test_predictions_cover_exactly_the_known_users_and_books(
    on_odd_site, odd_dir, model
):
    users, books = model
    result = on_odd_site["als_predictions"]
    log = query_to_pandas(odd_dir, inputs_sql.LOG)
    assert sorted(result.seq) == sorted(
        log.seq[log.user_id.isin(users) & log.item_id.isin(books)]
    )
    assert_vectors_match(result, users, books)
    dot_products = (np.stack(result.user_vector) * np.stack(result.item_vector)).sum(
        axis=1
    )
    assert list(result.prediction) == pytest.approx(dot_products, abs=1e-4)


@pytest.mark.parametrize("name", ["als_top_books", "approx_als_recommendations"])
def test_top_books_per_user(on_odd_site, model, name):
    result = on_odd_site[name]
    assert_vectors_match(result, *model)
    assert_top_n_lists(result, "user_id", "item_id", *model, 10)


def test_top_users_per_book(on_odd_site, model):
    result = on_odd_site["als_book_audiences"]
    assert_top_n_lists(result, "item_id", "user_id", *reversed(model), 10)


def test_top_books_for_requesting_users(on_odd_site, odd_dir, model):
    users, books = model
    requests = query_to_pandas(odd_dir, "rec_requests")
    requesting_users = {user: users[user] for user in requests.user_id if user in users}
    result = on_odd_site["als_for_requests"]
    assert_top_n_lists(result, "user_id", "item_id", requesting_users, books, 20)


def test_unseen_recommendations_contain_only_unrated_catalog_books(
    on_odd_site, odd_dir, model
):
    users, books = model
    catalog_ids = set(query_to_pandas(odd_dir, inputs_sql.CATALOG).item_id)
    log = query_to_pandas(odd_dir, inputs_sql.LOG)
    result = on_odd_site["als_unseen_recommendations"]
    eligible_books = {
        book: vector for book, vector in books.items() if book in catalog_ids
    }
    rated_pairs = set(zip(log.user_id, log.item_id))
    assert_top_n_lists(
        result, "user_id", "item_id", users, eligible_books, 10, rated_pairs
    )


def test_similar_books_are_cosine_nearest_neighbors(on_odd_site, model):
    normalized = {
        book: vector / np.linalg.norm(vector) for book, vector in model[1].items()
    }
    result = on_odd_site["als_similar_books"]
    result["score"] = result.similarity
    assert_top_n_lists(
        result,
        "item_id",
        "neighbor_id",
        normalized,
        normalized,
        10,
        set(zip(normalized, normalized)),
    )


def test_fold_in_gives_new_users_the_least_squares_vector(on_odd_site, odd_dir, model):
    users, books = model
    feed = query_to_pandas(odd_dir, f"({streams_sql.STREAM_CURRENT_RATINGS})")
    new_ratings = feed[
        ~feed.deleted & ~feed.user_id.isin(users) & feed.item_id.isin(books)
    ]
    result = on_odd_site["als_fold_in_users"]
    assert (
        sorted(zip(result.user_id, result.item_id))
        == sorted(zip(new_ratings.user_id, new_ratings.item_id))
        != []
    )
    actual = extract_vectors(result, "user_id", "user_vector")
    for user, user_ratings in new_ratings.groupby("user_id"):
        expected = solve_ridge(
            stack_vectors(books, user_ratings.item_id), user_ratings.rating
        )
        assert actual[user] == pytest.approx(expected, abs=1e-4)


@pytest.mark.parametrize(
    ("name", "suffix"), [("als_cf", "id"), ("als_cf_hashed_ids", "key")]
)
def test_end_to_end_job_ranks_all_train_books(
    spark, on_odd_site, odd_dir, saved, name, suffix
):
    def hash_id(text, modulus):
        return int(hashlib.sha1(text.encode()).hexdigest(), 16) % modulus

    train = query_to_pandas(odd_dir, inputs_sql.TRAIN_LINES)
    if suffix == "key":
        n_users = train.user_id.nunique()
        train["user_id"] = [hash_id(user, 10**6) for user in train.user_id]
        train["item_id"] = [hash_id(f'"{book}"', 10**8) for book in train.item_id]
        assert train.user_id.nunique() == n_users - 1
    users, books = collect_vectors(load_saved_model(spark, saved / name))
    assert (set(users), set(books)) == (set(train.user_id), set(train.item_id))
    assert_top_n_lists(
        on_odd_site[name], f"user_{suffix}", f"item_{suffix}", users, books, 10
    )
    errors = to_pandas(OutputFolder(spark, str(saved / name)).read("errors"))
    reported_rmse = errors.set_index(["split", "metric"]).value["train", "rmse"]
    assert reported_rmse == pytest.approx(rmse(train, users, books))


def test_hashed_id_job_fits_train_ratings(spark, sample_dir, tmp_path):
    factorization.als_cf_hashed_ids(spark, sample_dir, str(tmp_path))
    report = (
        OutputFolder(spark, str(tmp_path)).read("error_report").where("split = 'train'")
    )
    assert (
        report.first().rmse
        < query_to_pandas(sample_dir, inputs_sql.TRAIN_LINES).rating.std() / 2
    )


def test_error_query_matches_model_saved_by_job(spark, on_odd_site, odd_dir, saved):
    users, books = collect_vectors(load_saved_model(spark, saved / "als_cf"))
    test = query_to_pandas(odd_dir, inputs_sql.TEST_LINES)
    predictable = test[test.user_id.isin(users) & test.item_id.isin(books)]
    report = on_odd_site["als_cf_errors"].set_index("split")
    assert report.rmse["test"] == pytest.approx(
        rmse(predictable, users, books), abs=1e-4
    )


def test_model_is_independent_of_partitioning(spark, odd_dir):
    models = []
    for n_partitions in (1, 5):
        with settings(spark, {"spark.sql.shuffle.partitions": str(n_partitions)}):
            models.append(
                collect_vectors(
                    als.fit(clean_log(spark, odd_dir).repartition(n_partitions))
                )
            )
    for left, right in zip(*models):
        assert stack_vectors(left, left) == pytest.approx(
            stack_vectors(right, left), abs=1e-4
        )


def test_saved_models_load_after_queries_finish(spark, on_odd_site, saved):
    best = on_odd_site["als_tuning"].query("is_best").iloc[0]
    saved_settings = load_saved_model(spark, saved / "als_tuning").settings
    assert (saved_settings.n_factors, saved_settings.penalty) == (
        best.n_factors,
        best.penalty,
    )
    for name in ("als_factors", "als_implicit_factors"):
        for _, axis_factors in to_pandas(
            load_saved_model(spark, saved / name).factors()
        ).groupby("axis"):
            assert sorted(axis_factors.id_key) == list(range(len(axis_factors)))


def test_requests_are_served_from_saved_model(spark, on_odd_site, odd_dir, saved):
    name = "recommend_from_saved_model"
    users, books = collect_vectors(load_saved_model(spark, saved / name / "training"))
    requests = query_to_pandas(odd_dir, "rec_requests")
    for axis, query_vectors, candidates, n in (
        ("user", users, books, 20),
        ("item", books, users, 10),
    ):
        result = on_odd_site[name][on_odd_site[name]["axis"] == axis]
        assert sorted(result.id) == sorted(requests[f"{axis}_id"].dropna().unique())
        assert (
            list(result.known) == list(result.id.isin(query_vectors))
            and not result.known.all()
        )
        assert (
            list(result.n_answers)
            == list(result.known * n)
            == list(map(len, result.answers))
        )
        assert list(result.vector.notna()) == list(result.known)
        for row in result[result.known].itertuples():
            top_scores = np.sort(stack_vectors(candidates, candidates) @ row.vector)[
                ::-1
            ][:n]
            assert [answer["score"] for answer in row.answers] == pytest.approx(
                top_scores, abs=1e-5
            )
            for answer in row.answers:
                assert (answer["vector"] == candidates[answer["id"]]).all()
                assert answer["score"] == pytest.approx(
                    query_vectors[row.id] @ answer["vector"], abs=1e-5
                )


def test_final_learning_curve_rmse_matches_trained_model(on_odd_site, odd_dir, model):
    users, books = model
    test = query_to_pandas(odd_dir, inputs_sql.TEST_LOG)
    predictable = test[test.user_id.isin(users) & test.item_id.isin(books)]
    curve = on_odd_site["als_convergence"].set_index("iteration")
    assert set(curve.n_test) == {len(predictable)}
    assert curve.test_rmse[10] == pytest.approx(
        rmse(predictable, users, books), abs=1e-4
    )


def test_error_metrics_exclude_cold_start_users_and_books(spark, sample_dir):
    report = to_pandas(factorization.als_cf_errors(spark, sample_dir)).set_index(
        "split"
    )
    train = query_to_pandas(sample_dir, inputs_sql.TRAIN_LINES)
    test = query_to_pandas(sample_dir, inputs_sql.TEST_LINES)
    is_predictable = test.user_id.isin(train.user_id) & test.item_id.isin(train.item_id)
    assert report.n_ratings.to_dict() == {"train": len(train), "test": len(test)}
    assert report.n_predicted.to_dict() == {
        "train": len(train),
        "test": is_predictable.sum(),
    }
    assert list(report.rmse**2) == pytest.approx(list(report.mse))
    assert report.rmse["train"] < train.rating.std() / 2 < report.rmse["test"]


def test_loss_decreases_every_iteration(spark, sample_dir):
    curve = to_pandas(factorization.als_convergence(spark, sample_dir)).sort_values(
        "iteration"
    )
    train = query_to_pandas(sample_dir, inputs_sql.TRAIN_LOG)
    assert list(curve.iteration) == list(range(1, 11))
    assert set(curve.n_train) == {len(train)}
    assert (np.diff(curve.loss) < 0).all()
    assert (curve.loss > curve.n_train * curve.train_rmse**2).all()
    assert curve.train_rmse.iloc[-1] < train.rating.std() / 2


def test_stronger_regularization_fits_worse_and_generalizes_better(spark, sample_dir):
    report = to_pandas(factorization.als_tuning(spark, sample_dir)).set_index("setting")
    assert len(report) == 6
    assert list(report.index[report.is_best]) == [report.validation_rmse.idxmin()]
    for n_factors in (5, 10):
        assert report.fit_rmse[f"{n_factors}/1"] > report.fit_rmse[f"{n_factors}/0.01"]
        assert (
            report.validation_rmse[f"{n_factors}/1"]
            < report.validation_rmse[f"{n_factors}/0.01"]
        )


def test_user_clusters_converge_with_low_inertia(spark, sample_dir):
    result = to_pandas(factorization.reader_taste_clusters(spark, sample_dir))
    vectors = np.stack(result.taste)
    centroids = extract_vectors(result, "cluster", "center")
    assert set(centroids) <= set(range(20))
    assert np.linalg.norm(vectors, axis=1) == pytest.approx(1, abs=1e-5)
    assigned_distances = np.linalg.norm(
        vectors - stack_vectors(centroids, result.cluster), axis=1
    )
    for cluster, centroid in centroids.items():
        assert (
            np.linalg.norm(vectors[result.cluster == cluster].mean(axis=0) - centroid)
            < 0.05
        )
        assert (
            assigned_distances <= np.linalg.norm(vectors - centroid, axis=1) + 1e-5
        ).all()
    assert (assigned_distances**2).sum() < (
        (vectors - vectors.mean(axis=0)) ** 2
    ).sum() / 2


def test_users_with_same_normalized_vector_form_one_cluster(spark):
    users = create_df(
        spark, [("a", [0, 2]), ("b", [0, 5])], "user_id string, vector array<float>"
    )
    clusters = cluster_users(
        FactorModel(users, users.limit(0), AlsSettings(n_factors=2)), 20
    )
    assert_rows_equal(clusters, [(user, [0.0, 1.0], 0, [0.0, 1.0]) for user in "ab"])


def test_clustering_raises_if_not_converged(spark, monkeypatch):
    monkeypatch.setattr(clustering, "_MAX_ITERATIONS", 1)
    users = spark.range(300).selectExpr(
        "id AS user_id", "array(sin(id), cos(id)) AS vector"
    )
    with pytest.raises(RuntimeError, match="still"):
        cluster_users(
            FactorModel(users, users.limit(0), AlsSettings(n_factors=2)), 7, 1e-4
        )


def test_stacked_model_beats_mean_baseline_on_held_out_ratings(spark, larger_dir):
    result = to_pandas(factorization.stacked_rating_model(spark, larger_dir))
    assert sorted(result.seq) == sorted(
        query_to_pandas(larger_dir, inputs_sql.TEST_LOG).seq
    )
    assert np.isfinite(result.prediction).all()
    train_mean = query_to_pandas(larger_dir, inputs_sql.TRAIN_LOG).rating.mean()
    assert np.linalg.norm(result.rating - result.prediction) < 0.92 * np.linalg.norm(
        result.rating - train_mean
    )


def test_stacked_model_has_no_test_label_leakage(spark, odd_dir, on_odd_site, tmp_path):
    before = (
        on_odd_site["stacked_rating_model"].set_index("seq").prediction.sort_index()
    )
    altered_ratings_sql = f"""
        SELECT * REPLACE (if(seq IN (SELECT seq FROM {inputs_sql.TEST_LOG}), 2, rating) AS rating)
        FROM ratings
    """
    altered_dir = small_site.write(
        tmp_path, {"ratings": run_sql(odd_dir, altered_ratings_sql)}
    )
    after = to_pandas(
        factorization.stacked_rating_model(spark, altered_dir)
    ).sort_values("seq")
    assert list(after.prediction) == pytest.approx(list(before), abs=1e-3)


def test_empty_input_returns_empty_results_or_placeholder_reports(
    spark, empty_dir, tmp_path
):
    row_counts = {
        name: len(result)
        for name, result in run_all_queries(spark, empty_dir, tmp_path).items()
    }
    report_row_counts = {"als_cf_errors": 2, "als_convergence": 10, "als_tuning": 6}
    assert row_counts == dict.fromkeys(row_counts, 0) | report_row_counts
