"""Region similarity and day clustering based on normalised profiles of 24 hourly mean loads."""

import json
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    avg,
    col,
    count,
    from_json,
    inline,
    lit,
    sqrt,
    struct,
    to_date,
    transform,
    var_pop,
    when,
)

from loadcast.functions.numeric import euclidean_distance
from loadcast.functions.timegrid import HOURS_PER_DAY
from loadcast.operators.hashed_search import find_approximate_neighbours
from loadcast.operators.series import non_null_loads
from loadcast.sources.folders import materialize

_MIN_PROFILE_RANGE_MW = 1e-6


def find_similar_regions(demand: DataFrame, k: int = 3) -> DataFrame:
    """For each region, find the `k` other regions with the most highly correlated mean daily profiles.

    Correlations are exact, but with very many regions the search may miss a better match. It continues until, on a
    sample of regions, 95% of the rows are within 0.001 of the region's true `k`-th highest correlation.
    """
    centred = transform("hourly", lambda load: load - col("mean"))
    profiles = materialize(
        _hourly_means(demand, [col("region").alias("id")])
        .filter(array_max("hourly") - array_min("hourly") > _MIN_PROFILE_RANGE_MW)
        .select(
            "id",
            transform(centred, lambda offset: offset / col("norm")).alias("vector"),
        ),
        "load-profiles",
    )
    # For mean-centred unit vectors, cosine similarity equals Pearson correlation.
    return find_approximate_neighbours(profiles, k).select(
        col("id").alias("region"),
        col("neighbour").alias("similar_region"),
        col("rank").alias("similarity_rank"),
        col("cosine").alias("correlation"),
    )


def cluster_days(demand: DataFrame, num_clusters: int = 6, seed: int = 42) -> DataFrame:
    """Cluster complete region-days by load profile with k-means, and return each day's distance to its centroid."""
    profiles = materialize(
        _hourly_means(demand, [col("region"), to_date("utc_ts").alias("utc_date")])
        .filter(col("magnitude") > 0)
        .select(
            "region",
            "utc_date",
            transform("hourly", lambda load: load / col("magnitude")).alias("shape"),
        ),
        "day-shapes",
    )
    if profiles.isEmpty():
        return profiles.select(
            "region",
            "utc_date",
            lit(0).alias("cluster_id"),
            lit(0.0).alias("centre_distance"),
        )

    vectors = profiles.select(array_to_vector("shape").alias("features"))
    model = KMeans(k=num_clusters, seed=seed, maxIter=50, tol=1e-3).fit(vectors)
    centres = [centre.tolist() for centre in model.clusterCenters()]
    clusters = _summarise_clusters(profiles, centres)

    # K-means can leave clusters empty. Reseed each with the profile farthest from its assigned centre.
    while (
        len(clusters) < num_clusters
        and (farthest := max(cluster.farthest for cluster in clusters)).distance > 0
    ):
        centres = [centres[cluster.cluster_id] for cluster in clusters] + [
            farthest.shape
        ]
        clusters = _summarise_clusters(profiles, centres)

    centres = [centres[cluster.cluster_id] for cluster in clusters]
    centroid = _vectors_literal([cluster.centre for cluster in clusters])[
        col("cluster_id")
    ]
    return _assign_clusters(profiles, centres).select(
        "region",
        "utc_date",
        "cluster_id",
        euclidean_distance(col("shape"), centroid).alias("centre_distance"),
    )


def _hourly_means(demand: DataFrame, keys: Sequence[Column]) -> DataFrame:
    """Compute `hourly` mean loads and their `mean`, `magnitude` and centred `norm` for groups covering all 24 hours."""
    hourly_loads = (
        non_null_loads(demand)
        .groupBy(*keys, F.hour("utc_ts").alias("hour"))
        .agg(avg("load_mw").alias("load"))
    )
    hour_cols = [
        F.max(when(col("hour") == hour, col("load"))) for hour in range(HOURS_PER_DAY)
    ]
    return (
        hourly_loads.groupBy(*hourly_loads.columns[: len(keys)])
        .agg(
            count("*").alias("hours"),
            array(*hour_cols).alias("hourly"),
            avg("load").alias("mean"),
            avg(F.abs("load")).alias("magnitude"),
            sqrt(var_pop("load") * HOURS_PER_DAY).alias("norm"),
        )
        .filter(col("hours") == HOURS_PER_DAY)
    )


def _assign_clusters(
    profiles: DataFrame, centres: Sequence[Sequence[float]]
) -> DataFrame:
    def measure_distance(centre: Column, cluster_id: Column) -> Column:
        return struct(
            euclidean_distance(col("shape"), centre).alias("distance"),
            cluster_id.alias("cluster_id"),
        )

    return profiles.select(
        "*",
        inline(
            array(array_min(transform(_vectors_literal(centres), measure_distance)))
        ),
    )


def _summarise_clusters(
    profiles: DataFrame, centres: Sequence[Sequence[float]]
) -> list[Row]:
    """Collect one row per non-empty cluster, with its mean profile as `centre` and its `farthest` member."""
    centroid = array(*[avg(col("shape")[hour]) for hour in range(HOURS_PER_DAY)])
    clusters = _assign_clusters(profiles, centres).groupBy("cluster_id")
    return sorted(
        clusters.agg(
            centroid.alias("centre"),
            F.max(struct("distance", "shape")).alias("farthest"),
        ).collect()
    )


def _vectors_literal(vectors: Sequence[Sequence[float]]) -> Column:
    return from_json(lit(json.dumps(vectors)), "array<array<double>>")
