"""User segmentation by k-means clustering of normalized latent factor vectors."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, sqrt

from shelfwise.functions.vectors import dot, unit
from shelfwise.operators.factor_model import FactorModel

_MAX_ITERATIONS = 300
_TOLERANCES = (0.01, 0.001, 0.0)


def cluster_users(
    model: FactorModel, n_clusters: int, max_drift: float = 0.04
) -> DataFrame:
    """Return each user's normalized ``taste`` vector, ``cluster`` and cluster ``center``.

    Vectors are normalized because their magnitude mostly reflects how generously a user rates.
    K-means stops early and is rerun with a tighter tolerance only if a centroid is more than
    ``max_drift`` from the mean of its members. Raises ``RuntimeError`` if it does not converge.
    """
    size = model.settings.n_factors
    user_vectors = model.users.select(
        "user_id", unit("vector", size).cast("array<float>").alias("taste")
    )
    # Spark's k-means fails with fewer than two distinct points.
    if user_vectors.select("taste").distinct().limit(2).count() < 2:
        return user_vectors.withColumns({"cluster": lit(0), "center": col("taste")})
    for tolerance in _TOLERANCES:
        clusters = _run_k_means(
            user_vectors, n_clusters, tolerance, model.settings.seed
        )
        if (drift := _max_centroid_drift(clusters, size)) <= max_drift:
            return clusters
    raise RuntimeError(
        f"a center is still {drift:.3f} off after {_MAX_ITERATIONS} iterations"
    )


def _run_k_means(
    user_vectors: DataFrame, k: int, tolerance: float, seed: int
) -> DataFrame:
    features = user_vectors.withColumn("features", array_to_vector("taste"))
    kmeans = KMeans(
        predictionCol="cluster", k=k, maxIter=_MAX_ITERATIONS, tol=tolerance, seed=seed
    )
    model = kmeans.fit(features)
    centers = lit([center.tolist() for center in model.clusterCenters()])
    center = centers[col("cluster")].cast("array<float>")
    return model.transform(features).drop("features").withColumn("center", center)


def _max_centroid_drift(clusters: DataFrame, size: int) -> float:
    mean_offset = array(*[expr(f"avg(taste[{i}] - center[{i}])") for i in range(size)])
    offsets = clusters.groupBy("cluster").agg(mean_offset.alias("drift"))
    return offsets.agg(sqrt(F.max(dot("drift", "drift", size)))).first()[0]
