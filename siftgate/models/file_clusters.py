"""Clustering of source files by failure profile, so that each producer issue is triaged only once."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit

from siftgate.functions.sql import array_of, aliased
from siftgate.operators.gate import REASON_CODES
from siftgate.operators.rules import has_reason_code, count_reason_combinations
from siftgate.sources.scratch import materialize_with_metrics


def cluster_files(
    validated_df: DataFrame, max_clusters: int = 8, seed: int = 0
) -> DataFrame:
    """Return each file's `cluster_id` (the smallest file name in its cluster) and `distance` from the centroid.

    A file's profile is the fraction of its rows with each reason code. Profiles are clustered with k-means.
    """
    reason_rates = array_of(
        f"sum(if({has_reason_code(code)}, row_count, 0)) / sum(row_count)"
        for code in REASON_CODES
    )
    profiles_df, metrics = materialize_with_metrics(
        count_reason_combinations(validated_df, "_source_file")
        .groupBy("_source_file")
        .agg(*aliased(profile=reason_rates, row_count="sum(row_count)")),
        files="count(*)",
    )
    if metrics["files"]:
        features_df = profiles_df.withColumn("features", array_to_vector("profile"))
        # The block solver fails if there are fewer distinct profiles than clusters.
        k_means = KMeans(
            k=max_clusters,
            seed=seed,
            maxIter=100,
            tol=1e-5,
            solver="row",
            predictionCol="cluster",
        )
        assigned_df = k_means.fit(features_df).transform(features_df)
    else:
        assigned_df = profiles_df.withColumn("cluster", lit(0))
    centroid = array_of(f"avg(profile[{index}])" for index in range(len(REASON_CODES)))
    # Safe to broadcast: at most `max_clusters` rows.
    clusters_df = broadcast(
        assigned_df.groupBy("cluster").agg(
            *aliased(cluster_id="min(_source_file)", mean=centroid)
        )
    )
    return assigned_df.join(clusters_df, "cluster").selectExpr(
        "_source_file",
        "row_count",
        "cluster_id",
        "sqrt(aggregate(zip_with(profile, mean, (a, b) -> a - b), 0d, (total, d) -> total + d * d)) AS distance",
    )
