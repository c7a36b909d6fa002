"""Group deployed functions into workload classes by traffic, latency and memory, using k-means clustering."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fleetmeter.functions.sql import all_of, assign, named
from fleetmeter.models.store import load_parameters, save_parameters
from fleetmeter.session import truncate_lineage

Centroids = list[list[float]]

# Each workload feature is the base-10 logarithm of one field's mean.
WORKLOAD_FEATURES = {
    "log_calls": "success_invocations",
    "log_latency": "average_execution_time",
    "log_memory": "pods_mem_sum_bytes",
}

_FEATURE_VECTOR = f"array({', '.join(WORKLOAD_FEATURES)})"
_CONVERGENCE_TOLERANCE = 1e-9
_MAX_ITERATIONS = 500


def build_workload_vectors(functions: DataFrame) -> DataFrame:
    """Compute each deployed function's feature vector from the points at which it was active."""
    active_df = functions.filter(
        all_of(f"{field} > 0" for field in WORKLOAD_FEATURES.values())
    )
    feature_aggs = {
        name: f"log10(avg({field}))" for name, field in WORKLOAD_FEATURES.items()
    }
    return active_df.groupBy("cluster_name", "function_name").agg(
        *named(**feature_aggs)
    )


def assign_classes(vectors: DataFrame, centroids: Centroids) -> DataFrame:
    """Add the ``class_id`` of the nearest centroid and the Euclidean ``distance`` to it."""
    squared_distances = (
        " + ".join(
            f"pow({name} - {x!r}D, 2)" for name, x in zip(WORKLOAD_FEATURES, centroid)
        )
        for centroid in centroids
    )
    distance_array = f"CAST(array({', '.join(squared_distances)}) AS array<double>)"
    return assign(
        vectors,
        class_id=f"int(array_position({distance_array}, array_min({distance_array}))) - 1",
        distance=f"sqrt(array_min({distance_array}))",
    )


def fit_centroids(vectors: DataFrame, classes: int = 4, seed: int = 0) -> Centroids:
    """Run k-means to convergence. Returns fewer than ``classes`` centroids only if distinct vectors are too few."""
    if vectors.isEmpty():
        return []
    kmeans = KMeans(
        featuresCol="vector",
        k=classes,
        seed=seed,
        tol=_CONVERGENCE_TOLERANCE,
        maxIter=_MAX_ITERATIONS,
    )
    initial_centroids = kmeans.fit(
        vectors.select(array_to_vector(expr(_FEATURE_VECTOR)).alias("vector"))
    ).clusterCenters()
    return refine_centroids(
        vectors, sorted(centroid.tolist() for centroid in initial_centroids), classes
    )


def refine_centroids(
    vectors: DataFrame, centroids: Centroids, classes: int
) -> Centroids:
    """Run Lloyd's algorithm until the centroids converge, splitting a class whenever another is empty."""
    for _ in range(_MAX_ITERATIONS):
        grouped = assign_classes(vectors, centroids).groupBy("class_id")
        mean_expr = f"array({', '.join(f'avg({name})' for name in WORKLOAD_FEATURES)})"
        summaries = grouped.agg(
            *named(
                mean=mean_expr,
                least=f"min({_FEATURE_VECTOR})",
                greatest=f"max({_FEATURE_VECTOR})",
            )
        ).collect()
        split_candidates = sorted(
            summary.greatest
            for summary in summaries
            if summary.least != summary.greatest
        )
        new_centroids = sorted(
            [summary.mean for summary in summaries]
            + split_candidates[: classes - len(summaries)]
        )
        if (
            len(new_centroids) == len(centroids)
            and max(map(math.dist, new_centroids, centroids)) <= _CONVERGENCE_TOLERANCE
        ):
            return centroids
        centroids = new_centroids
    raise RuntimeError(f"the classes did not settle within {_MAX_ITERATIONS} passes")


def train_workload_classes(
    functions: DataFrame, folder: str, classes: int = 4
) -> DataFrame:
    """Fit and save the centroids, then classify every function. Classes are numbered by ascending traffic."""
    vectors = truncate_lineage(build_workload_vectors(functions))
    centroids = fit_centroids(vectors, classes)
    save_parameters(
        functions.sparkSession,
        folder,
        {"coordinates": list(WORKLOAD_FEATURES), "centres": centroids},
    )
    return assign_classes(vectors, centroids)


def load_centroids(spark: SparkSession, folder: str) -> Centroids:
    """Load the latest centroids saved by ``train_workload_classes``."""
    return load_parameters(spark, folder)["centres"]
