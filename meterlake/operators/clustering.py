"""K-means clustering of sites by their daily load shape."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.operators.profiles import normalized_daily_profiles
from meterlake.schemas import SITE
from meterlake.session import run_concurrently
from meterlake.sources.workspace import repartition_deterministically, materialize


def cluster_load_shapes(
    hourly: DataFrame, nb_clusters: int = 5, restarts: int = 3, seed: int = 42
) -> DataFrame:
    """Assign each site a ``cluster_no`` and compute its ``sq_distance`` to the cluster centroid.

    K-means only finds a local optimum, and sites with spiky loads can form singleton clusters, so
    the lowest-cost model from several restarts is used.
    """
    shapes = materialize(normalized_daily_profiles(hourly), "daily-shapes")
    if shapes.isEmpty():
        assignments = shapes.withColumn("cluster_no", F.lit(0))
    else:
        vector = array_to_vector(F.col("shape"))
        training_data = repartition_deterministically(
            shapes.select(SITE, vector.alias("features")), [SITE]
        )

        def fit(seed_offset: int) -> KMeansModel:
            kmeans = KMeans(
                predictionCol="cluster_no", k=nb_clusters, maxIter=40, tol=1e-3
            )
            return kmeans.setSeed(seed + seed_offset).fit(training_data)

        models = run_concurrently(shapes.sparkSession, fit, range(restarts))
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        assignments = best_model.transform(shapes.withColumn("features", vector))

    mean_shape = F.array(*[F.avg(F.col("shape")[hour]) for hour in range(24)])
    centroids = assignments.groupBy("cluster_no").agg(mean_shape.alias("centre"))
    sq_distance = sum(
        (F.col("shape")[hour] - F.col("centre")[hour]) ** 2 for hour in range(24)
    )
    # Safe to broadcast: there are at most nb_clusters centroids.
    return assignments.join(F.broadcast(centroids), "cluster_no").select(
        SITE, "mean_kw", "cluster_no", sq_distance.alias("sq_distance")
    )
