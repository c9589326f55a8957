"""Reader segmentation with k-means clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachmill.models.training import K_MEANS_SOLVER
from reachmill.plans import content
from reachmill.settings import DEFAULTS, Settings
from reachmill.sources.parquet_files import replace_table
from reachmill.sources.tables import SourceLike, Sources
from reachmill.sources.workspace import materialize, resolve_output_folder


def reader_segments(
    spark: SparkSession,
    source: SourceLike,
    out: str | None = None,
    segments: int = 6,
    min_views: int = 10,
    seed: int = 42,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Cluster readers with at least ``min_views`` views by their content type distribution.

    ``distance`` is the squared Euclidean distance from a reader's distribution to their segment's
    centroid. The centroids are saved to ``<out>/reader_segments/centres``.
    """
    sources = Sources.of(spark, source)
    content_types = settings.content_types
    reads = content.reads(
        sources["user_activities"], sources["content_items"], content_types
    )
    shares = ", ".join(
        f"count_if(content_type = {content_type.code}) / count(*)"
        for content_type in content_types
    )
    distributions = reads.groupBy("uid").agg(
        F.expr("count(*) AS views"), F.expr(f"array({shares}) AS mix")
    )
    readers = _cluster_readers(
        materialize(distributions.where(F.col("views") >= min_views)), segments, seed
    )

    means = ", ".join(f"avg(mix[{index}])" for index in range(len(content_types)))
    centroids = readers.groupBy("segment").agg(
        F.expr("count(*) AS readers"),
        F.lit([content_type.label for content_type in content_types]).alias(
            "content_types"
        ),
        F.expr(f"array({means}) AS centre"),
    )
    saved = replace_table(
        centroids, f"{resolve_output_folder(spark, out)}/reader_segments/centres"
    )
    squared_diffs = "zip_with(mix, centre, (own, mean) -> pow(own - mean, 2))"
    distance = (
        f"aggregate({squared_diffs}, 0.0D, (sum, square) -> sum + square) AS distance"
    )
    return readers.join(saved, "segment").selectExpr(
        "uid", "views", "segment", distance
    )


def _cluster_readers(readers: DataFrame, num_segments: int, seed: int) -> DataFrame:
    """Assign segments by fitting k-means on distinct ``mix`` values, weighted by reader count."""
    features = array_to_vector(F.col("mix"))
    points = materialize(readers.groupBy("mix").count())
    if points.count() < 2:
        return readers.withColumn("segment", F.lit(0))
    # Use one init step per segment: with few points, the default of two may find too few centroids.
    k_means = KMeans(
        k=num_segments,
        solver=K_MEANS_SOLVER,
        seed=seed,
        initSteps=num_segments,
        maxIter=50,
        tol=1e-3,
        weightCol="count",
        predictionCol="segment",
    )
    model = k_means.fit(points.withColumn("features", features))
    return model.transform(readers.withColumn("features", features)).drop("features")
