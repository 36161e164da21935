"""Periodicity detection for irregularly sampled series."""

from math import tau

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    cos,
    count,
    desc,
    lit,
    pmod,
    posexplode,
    sin,
    when,
    xxhash64,
    zeroifnull,
)

from tallymill.functions.numeric import safe_divide
from tallymill.functions.times import DAY, to_micros, micros_between
from tallymill.operators.points import SERIES_KEY, filter_valid_points
from tallymill.operators.skew import (
    MAX_HEAVY_KEYS,
    can_broadcast,
    get_hot_key_threshold,
    broadcast_join_hot_keys,
    lookup_join,
    estimate_task_count,
)
from tallymill.plans.inputs import read_points_for_metrics
from tallymill.plans.scope import ALL_DAYS, Scope
from tallymill.sources.inputs import read_table
from tallymill.sources.workspace import materialize

# In days. Periods between 1 and 2 days are skipped: daily sampling aliases them to longer ones.
CANDIDATE_PERIODS = (1.0, *(quarters / 4 for quarters in range(8, 121)))
WEEKLY_PERIOD = 7.0
# Powers within this tolerance are treated as equal.
POWER_TOLERANCE = 1e-9


def detect_series_periods(
    spark: SparkSession,
    input_dir: str,
    *,
    min_points: int = 28,
    scope: Scope = ALL_DAYS
) -> DataFrame:
    """Find the dominant period and its power for each flow and gauge series.

    The periodogram uses exact observation times, so gaps and irregular intervals need no
    resampling. A period's power approximates the fraction of variance explained by a sinusoid of
    that period. Candidates are 1 day and 2 to 30 days in quarter-day steps, up to half the series'
    time span; ties go to the shortest. A series must have at least `min_points` valid points, span
    at least two weeks and not be constant.
    """
    metrics = read_table(spark, input_dir, "metric_defs")
    metrics = metrics.filter(col("metric_kind").isin("flow", "gauge"))
    points = materialize(
        filter_valid_points(
            read_points_for_metrics(spark, input_dir, metrics, scope), metrics
        )
    )
    series_stats = materialize(_summarize_series(points, min_points))
    hot_series = materialize(
        series_stats.filter(col("point_count") > get_hot_key_threshold(spark))
        .orderBy(desc("point_count"), *SERIES_KEY)
        .limit(MAX_HEAVY_KEYS)
    )
    regular_points = _partition_by_series(
        broadcast_join_hot_keys(points, hot_series, SERIES_KEY, "anti"),
        series_stats.filter("usable"),
    )
    salted_points = _partition_large_series(
        broadcast_join_hot_keys(points, hot_series, SERIES_KEY, "semi"),
        hot_series.filter("usable"),
    )
    # Union last, so series that fit in one partition are processed without another shuffle.
    return _select_dominant_period(_compute_periodogram(regular_points)).unionByName(
        _select_dominant_period(_compute_periodogram(salted_points))
    )


def _summarize_series(points: DataFrame, min_points: int) -> DataFrame:
    """Return `point_count`, `total`, `start`, `span` and a `usable` flag for each series."""
    value = col("metric_value")
    observed_at = col("observed_at")
    point_count = col("point_count")
    series_stats = points.groupBy(*SERIES_KEY).agg(
        count("*").alias("point_count"),
        F.sum(value).alias("total"),
        F.min(observed_at).alias("start"),
        micros_between(F.min(observed_at), F.max(observed_at)).alias("span"),
        (F.min(value) < F.max(value)).alias("varies"),
    )
    is_usable = (
        (point_count >= min_points)
        & col("varies")
        & (col("span") >= to_micros(2 * WEEKLY_PERIOD * DAY))
    )
    return series_stats.withColumn("usable", is_usable).drop("varies")


def _partition_by_series(points: DataFrame, series_stats: DataFrame) -> DataFrame:
    """Return mean-centred points for the given series, partitioned by series key."""
    counts = series_stats.agg(count("*"), zeroifnull(F.sum("point_count")))
    series_count, point_count = counts.first()
    # Besides its input points, a task holds three rows per period: partial, final and sorted.
    num_partitions = estimate_task_count(
        points.sparkSession, point_count + 3 * len(CANDIDATE_PERIODS) * series_count
    )
    if can_broadcast(series_stats):
        return _centre_points(
            lookup_join(points, series_stats, SERIES_KEY)
        ).repartition(num_partitions, *SERIES_KEY)
    # The hash join reuses this shuffle. Each task holds only its series' stats and sorts no points.
    partitioned_points = points.repartition(num_partitions, *SERIES_KEY)
    return _centre_points(
        partitioned_points.join(series_stats.hint("shuffle_hash"), list(SERIES_KEY))
    )


def _partition_large_series(points: DataFrame, series_stats: DataFrame) -> DataFrame:
    """Return mean-centred points for the given series, salted into buckets that fit one task."""
    centred_points = _centre_points(lookup_join(points, series_stats, SERIES_KEY))
    num_salt_buckets = ceil(
        col("point_count") / get_hot_key_threshold(points.sparkSession)
    )
    # Co-locating each bucket lets its rows be partially aggregated per period before the next shuffle.
    return centred_points.repartition(
        *SERIES_KEY, pmod(xxhash64("elapsed"), num_salt_buckets)
    )


def _centre_points(points: DataFrame) -> DataFrame:
    """Compute each point's `deviation` from the mean and microseconds `elapsed` since `start`.

    The points must already be joined to their series statistics.
    """
    value = col("metric_value")
    point_count = col("point_count")
    return points.select(
        *SERIES_KEY,
        point_count,
        "span",
        micros_between("start", "observed_at").alias("elapsed"),
        # Subtract as decimals to preserve precision when the amplitude is small relative to the mean.
        safe_divide(
            value * point_count.cast("decimal(15,0)") - col("total"), point_count
        ).alias("deviation"),
    )


def _compute_periodogram(points: DataFrame) -> DataFrame:
    """Compute the `power` of each candidate `period` for each series."""
    period_micros = (col("period") * to_micros(DAY)).cast("long")
    phase = tau * (col("elapsed") % period_micros) / period_micros
    deviation = col("deviation")
    cos_sum, sin_sum = (F.sum(deviation * trig_fn(phase)) for trig_fn in (cos, sin))
    power = 2 * (cos_sum**2 + sin_sum**2) / (count("*") * F.sum(deviation * deviation))
    return (
        points.select(
            "*", posexplode(lit(list(CANDIDATE_PERIODS))).alias("place", "period")
        )
        .filter(2 * period_micros <= col("span"))
        # Group lookups are much faster when keys differ in an integer column, not only in a double.
        .groupBy(*SERIES_KEY, "point_count", "period", "place")
        .agg(power.alias("power"))
    )


def _select_dominant_period(periodogram: DataFrame) -> DataFrame:
    """Return each series' strongest period (shortest on ties), its power and the weekly power."""
    power = col("power")
    period = col("period")
    series_window = Window.partitionBy(*SERIES_KEY)
    is_strongest = power >= F.max(power).over(series_window) - POWER_TOLERANCE
    return (
        periodogram.withColumn("contender", when(is_strongest, period))
        .withColumn(
            "weekly_power",
            F.max(when(period == WEEKLY_PERIOD, power)).over(series_window),
        )
        .withColumn("period_days", F.min("contender").over(series_window))
        .filter(period == col("period_days"))
        .withColumnRenamed("power", "period_power")
        .select(
            *SERIES_KEY, "point_count", "period_days", "period_power", "weekly_power"
        )
    )
