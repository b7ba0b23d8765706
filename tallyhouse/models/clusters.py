"""Cluster segments by their rating distributions."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.measures import deterministic_sum
from tallyhouse.functions.questions import SCALE_ANSWERS
from tallyhouse.keys import ORG
from tallyhouse.operators.ratings import segment_histograms
from tallyhouse.scratch import materialize
from tallyhouse.skew import skew_join
from tallyhouse.sources.tables import SurveyTables

SEGMENTS_PER_PARTITION = 200_000
MIN_PARTITIONS = 4


def segment_profile_clusters(
    tables: SurveyTables, n_clusters: int = 5, min_answers: int = 20, seed: int = 0
) -> DataFrame:
    """Run k-means on the segments of all tenants, using the share of each rating as features.

    ``distance`` is the Euclidean distance from the segment to its cluster's centroid.
    """
    n_answers = F.col("n_answers")
    shares = F.transform("counts", lambda count: count / n_answers).alias("shares")
    profiles = materialize(
        segment_histograms(tables)
        .filter(n_answers >= min_answers)
        .select("segment_id", ORG, n_answers, shares)
    )
    n_segments = profiles.count()
    if n_segments > 1:
        # K-means initialization samples by position, so partitioning must depend only on the data.
        n_partitions = max(
            math.ceil(n_segments / SEGMENTS_PER_PARTITION), MIN_PARTITIONS
        )
        features_df = (
            profiles.repartition(n_partitions, "segment_id")
            .sortWithinPartitions("segment_id")
            .withColumn("features", array_to_vector("shares"))
        )
        kmeans = KMeans(
            k=n_clusters, seed=seed, maxIter=100, tol=1e-4, predictionCol="cluster"
        )
        assignments = kmeans.fit(features_df).transform(features_df)
    else:
        assignments = profiles.withColumn("cluster", F.lit(0))

    dimensions = range(len(SCALE_ANSWERS))
    centroid = F.array(
        [deterministic_sum(F.col("shares")[i]) / F.count("*") for i in dimensions]
    )
    centroids = assignments.groupBy("cluster").agg(centroid.alias("centre"))
    distance = F.sqrt(
        sum((F.col("shares")[i] - F.col("centre")[i]) ** 2 for i in dimensions)
    )
    return skew_join(assignments, centroids, ["cluster"]).select(
        "segment_id", ORG, n_answers, "cluster", distance.alias("distance")
    )
