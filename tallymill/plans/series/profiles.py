"""K-means clustering of flow series by weekly profile."""

from math import ceil

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    lit,
    sqrt,
    weekday,
    when,
)

from tallymill.functions.numeric import mean
from tallymill.operators.points import SERIES_KEY, compute_daily_totals
from tallymill.plans.inputs import read_points
from tallymill.plans.scope import ALL_DAYS, Scope
from tallymill.sources.workspace import materialize

WEEKDAYS = range(7)
SATURDAY, SUNDAY = 5, 6

# K-means can converge to a poor local optimum, so fit once per seed and keep the best model.
SEEDS = (1, 2, 3)
PROFILES_PER_TASK = 1_000_000
MIN_TASKS = 4


def cluster_weekly_profiles(
    spark: SparkSession, input_dir: str, *, clusters: int = 4, scope: Scope = ALL_DAYS
) -> DataFrame:
    """Cluster flow series by weekly profile, so that sites can be compared with their peers.

    A profile is each weekday's share of an average week, so it is independent of site size.
    There are at most `clusters` clusters, numbered in ascending order of weekend share.
    `centre_distance` is the Euclidean distance from a series' profile to its cluster centroid.
    """
    points = read_points(spark, input_dir, "flow", scope).filter(
        col("metric_value") >= 0
    )
    assignments = _assign_clusters(
        materialize(compute_weekly_profiles(points)), clusters
    )

    profile = col("profile")
    centroid = lit(_compute_centroids(assignments, clusters))[col("cluster_no")]
    squared_distance = sum((profile[day] - centroid[day]) ** 2 for day in WEEKDAYS)
    return assignments.select(
        *SERIES_KEY,
        (profile[SATURDAY] + profile[SUNDAY]).alias("weekend_share"),
        "cluster_no",
        sqrt(squared_distance).alias("centre_distance"),
    )


def compute_weekly_profiles(points: DataFrame) -> DataFrame:
    """Compute the `profile` of each series with data on all seven weekdays and a positive total."""

    def weekday_mean(day: int) -> Column:
        return mean(when(weekday("metric_day") == day, col("day_value")))

    averages = [col("averages")[day] for day in WEEKDAYS]
    return (
        compute_daily_totals(points)
        .groupBy(*SERIES_KEY)
        .agg(array(*map(weekday_mean, WEEKDAYS)).alias("averages"))
        .withColumn("week", sum(averages))
        .filter(col("week") > 0)
        .select(
            *SERIES_KEY,
            array(*(average / col("week") for average in averages)).alias("profile"),
        )
    )


def _assign_clusters(profiles: DataFrame, clusters: int) -> DataFrame:
    profile_count, has_distinct_profiles = profiles.select(
        count("*"), F.min("profile") != F.max("profile")
    ).first()
    if not has_distinct_profiles:
        # MLlib cannot fit a model to fewer than two distinct points.
        return profiles.withColumn("cluster_no", lit(0))
    vectors = profiles.withColumn("features", array_to_vector("profile"))
    model = _fit_best_model(
        vectors, clusters, tasks=max(MIN_TASKS, ceil(profile_count / PROFILES_PER_TASK))
    )
    weekend_shares = [
        centroid[SATURDAY] + centroid[SUNDAY] for centroid in model.clusterCenters()
    ]
    cluster_order = sorted(range(len(weekend_shares)), key=weekend_shares.__getitem__)
    cluster_no = array_position(lit(cluster_order), col("prediction")) - 1
    return model.transform(vectors).withColumn("cluster_no", cluster_no.cast("int"))


def _compute_centroids(assignments: DataFrame, clusters: int) -> list[list[float]]:
    """Return each cluster's mean profile, ordered by cluster number; empty clusters get zeros."""
    mean_profile = array(*(avg(col("profile")[day]) for day in WEEKDAYS))
    centroids = dict(assignments.groupBy("cluster_no").agg(mean_profile).collect())
    return [
        centroids.get(cluster_no, [0.0] * len(WEEKDAYS))
        for cluster_no in range(clusters)
    ]


def _fit_best_model(vectors: DataFrame, clusters: int, tasks: int) -> KMeansModel:
    # A seeded fit is only reproducible if partitioning and row order are deterministic.
    training_data = (
        vectors.repartition(tasks, *SERIES_KEY)
        .sortWithinPartitions(*SERIES_KEY)
        .persist()
    )
    try:
        kmeans = KMeans(k=clusters, maxIter=50, tol=1e-5)
        models = [kmeans.setSeed(seed).fit(training_data) for seed in SEEDS]
    finally:
        training_data.unpersist()
    return min(models, key=lambda model: model.summary.trainingCost)
