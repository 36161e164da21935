"""Data quality gate that validates each metric's daily load of readings before publishing."""

from collections.abc import Iterable
from datetime import date, timedelta
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    element_at,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tallymill.functions import all_not_null, first_matching_condition
from tallymill.functions.numeric import safe_divide, to_wide_decimal
from tallymill.functions.times import day_of
from tallymill.operators.points import POINT_KEY
from tallymill.operators.skew import (
    can_broadcast,
    get_hot_key_threshold,
    lookup_join,
    estimate_task_count,
)
from tallymill.sources.inputs import read_table
from tallymill.sources.loads import plan_loads, is_received_on
from tallymill.sources.schemas import INPUT_SCHEMAS
from tallymill.sources.stored import TableSpec
from tallymill.sources.workspace import materialize, resolve_output_dir, scratch_scope

# A load's baseline consists of the loads received this many days earlier.
BASELINE_LAG_DAYS = (7, 14, 21, 28)
MAX_INCOMPLETE_SHARE = Fraction(1, 20)
MAX_VOLUME_FACTOR = 2
MAX_DRIFT = Fraction(1, 4)
# Minimum sample size for both load and baseline; below it, drift is indistinguishable from noise.
MIN_VALUES = 20

_READING_COLUMNS = f"{INPUT_SCHEMAS['readings']}, received_day date"
PUBLISHED_READINGS = TableSpec("published_readings", _READING_COLUMNS, "received_day")
HELD_READINGS = TableSpec(
    "held_readings", f"{_READING_COLUMNS}, verdict string", "received_day"
)
LOAD_CHECKS = TableSpec(
    "load_checks",
    "metric_id bigint, received_day date, row_count bigint, expected_rows double, drift double, "
    "verdict string, published_rows bigint",
)


def gate_reading_loads(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each load (a metric's readings for one arrival day) and publish or hold all of it.

    The baseline is the metric's loads on the same weekday in the previous four weeks. A load is
    held as 'incomplete' if over 5% of its readings lack a site, metric or time, as 'volume' if its
    row count is under half or over twice the baseline mean, and as 'drift' if the
    Kolmogorov-Smirnov distance from the baseline's values exceeds 0.25. Returns all check results.

    Runs are incremental: only days that are new or have gained rows, and days that use them as a
    baseline, are processed. Their rows are overwritten, so reruns and restarts are idempotent.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    published_table, held_table, checks_table = (
        spec.at(spark, output_dir)
        for spec in (PUBLISHED_READINGS, HELD_READINGS, LOAD_CHECKS)
    )
    readings = read_table(spark, input_dir, "readings")
    readings = readings.withColumn("received_day", day_of("received_at")).select(
        "*", load_key()
    )

    for batch in plan_loads(readings, 1, done=checks_table.receipts()):
        days = _expand_days_by_lags(batch.day_rows, 1)
        with scratch_scope():
            checks = _compute_load_checks(
                readings.filter(is_received_on(_expand_days_by_lags(days, -1)))
            )
            checks = materialize(checks.filter(col("load.received_day").isin(days)))
            verdicts = checks.select("load", "verdict")
            checked_readings = lookup_join(
                readings.filter(is_received_on(days)), verdicts, ["load"]
            ).drop("load")
            if not can_broadcast(verdicts):
                # This join shuffles the readings; materialize to avoid repeating it for each table.
                checked_readings = materialize(checked_readings)
            is_passed = col("verdict") == "passed"
            for table, condition in (
                (published_table, is_passed),
                (held_table, ~is_passed),
            ):
                table.replace(
                    _deduplicate_and_partition_by_day(
                        checked_readings.filter(condition), checks.filter(condition)
                    ),
                    days,
                )

            published_counts = published_table.read(days).groupBy(load_key()).count()
            check_stats = checks.drop("delivered", "most_copies")
            new_checks = check_stats.join(published_counts, "load", "left").select(
                "load.*",
                *check_stats.columns[1:],
                zeroifnull("count").alias("published_rows"),
            )
            unchanged_checks = checks_table.read().filter(
                ~col("received_day").isin(days)
            )
            checks_table.replace(
                unchanged_checks.unionByName(new_checks), receipt=batch.receipt
            )
    return checks_table.read()


def load_key() -> Column:
    """Return the `load` join key, as a struct so that rows with a null metric also match."""
    return struct("metric_id", "received_day").alias("load")


def _deduplicate_and_partition_by_day(
    readings: DataFrame, checks: DataFrame
) -> DataFrame:
    """Deduplicate the readings of the loads in `checks` into balanced partitions of few days each.

    Each day gets a contiguous range of positions, and a reading's id is hashed into that range.
    A single shuffle therefore both co-locates duplicates and clusters rows by day for writing.
    """
    spark = readings.sparkSession
    day_col = col("received_day")
    has_hot_key = F.max("most_copies") > get_hot_key_threshold(spark)
    day_size = when(has_hot_key, F.sum("row_count")).otherwise(F.sum("delivered"))
    day_stats = sorted(
        checks.groupBy("load.received_day").agg(day_size, has_hot_key).collect()
    )
    if not day_stats:
        return readings.limit(0)
    # On days where a reading has too many duplicates for one task, deduplicate by aggregation first.
    if skewed_days := [day for day, _, is_skewed in day_stats if is_skewed]:
        deduplicated_df = readings.filter(is_received_on(skewed_days)).dropDuplicates(
            ["reading_id"]
        )
        readings = readings.filter(~day_col.isin(skewed_days)).unionByName(
            deduplicated_df
        )

    days, sizes, _ = map(list, zip(*day_stats))
    *offsets, total_rows = accumulate(sizes, initial=0)
    day_index = array_position(lit(days), day_col).cast("int")
    offset, length = (element_at(lit(values), day_index) for values in (offsets, sizes))
    position = offset + pmod(xxhash64("reading_id"), length)
    num_tasks = estimate_task_count(spark, total_rows)
    return (
        readings.withColumn("task", (position * num_tasks / total_rows).cast("int"))
        .repartitionById(num_tasks, "task")
        .dropDuplicates(["received_day", "reading_id", "task"])
    )


def _compute_load_checks(readings: DataFrame) -> DataFrame:
    """Compute the quality statistics and verdict for each `load`."""
    value_counts = materialize(
        readings.select(
            "reading_id",
            "load",
            "metric_value",
            all_not_null(*POINT_KEY).alias("complete"),
        )
        .groupBy("reading_id", "load", "metric_value", "complete")
        .agg(count("*").alias("copies"))
        .groupBy("load", "metric_value")
        .agg(
            count("*").alias("rows"),
            count_if(~col("complete")).alias("incomplete"),
            F.sum("copies").alias("delivered"),
            F.max("copies").alias("most_copies"),
        )
    )
    is_current = col("lag") == 0
    has_value = all_not_null("metric_value")
    load_stats = materialize(
        _explode_baseline_lags(value_counts)
        .groupBy("load")
        .agg(
            _sum_if(is_current, "rows").alias("row_count"),
            _sum_if(is_current, "incomplete").alias("incomplete"),
            _sum_if(is_current, "delivered").alias("delivered"),
            F.max(when(is_current, col("most_copies"))).alias("most_copies"),
            _sum_if(is_current & has_value, "rows").alias("own_values"),
            _sum_if(~is_current & has_value, "rows").alias("baseline_values"),
            _sum_if(~is_current, "rows").alias("baseline_rows"),
            bit_count(bit_or(when(~is_current, expr("shiftleft(1L, lag)")))).alias(
                "baselines"
            ),
        )
        .filter("row_count > 0")
    )

    scaled_rows = col("row_count") * col("baselines")
    baseline_rows = col("baseline_rows")
    ks_scale = to_wide_decimal("own_values") * to_wide_decimal("baseline_values")
    failure_conditions = {
        "incomplete": _exceeds_ratio(
            col("incomplete"), col("row_count"), MAX_INCOMPLETE_SHARE
        ),
        "volume": (scaled_rows * MAX_VOLUME_FACTOR < baseline_rows)
        | (scaled_rows > baseline_rows * MAX_VOLUME_FACTOR),
        "drift": _exceeds_ratio(col("gap"), ks_scale, MAX_DRIFT),
    }
    return load_stats.join(
        _compute_ks_gaps(value_counts, load_stats), "load", "left"
    ).select(
        "load",
        "row_count",
        safe_divide(baseline_rows, "baselines").alias("expected_rows"),
        safe_divide("gap", ks_scale).alias("drift"),
        coalesce(first_matching_condition(failure_conditions), lit("passed")).alias(
            "verdict"
        ),
        "delivered",
        "most_copies",
    )


def _explode_baseline_lags(value_counts: DataFrame) -> DataFrame:
    """Emit each row for its own `load` (`lag` 0) and for every load whose baseline includes it."""
    target_day = date_add("load.received_day", "lag")
    lagged_df = value_counts.withColumn("lag", explode(lit([0, *BASELINE_LAG_DAYS])))
    return lagged_df.withColumn(
        "load", col("load").withField("received_day", target_day)
    )


def _compute_ks_gaps(value_counts: DataFrame, load_stats: DataFrame) -> DataFrame:
    """Compute each load's KS statistic as `gap`, scaled by both sample sizes to keep it an integer.

    Values are range-partitioned into bands so that no task sorts an entire load. Each band reports
    only the net change and extremes of the CDF difference within it. Rows are exploded to the
    later loads after the shuffle.
    """
    value_counts = value_counts.filter(all_not_null("metric_value"))
    num_bands = estimate_task_count(
        value_counts.sparkSession, value_counts.count() * (1 + len(BASELINE_LAG_DAYS))
    )
    partitioned_df = value_counts.repartitionByRange(
        num_bands, "load.metric_id", "metric_value"
    )
    banded_df = partitioned_df.withColumn("band", spark_partition_id()).repartitionById(
        num_bands, "band"
    )
    sample_sizes = load_stats.select("load", "own_values", "baseline_values")
    sample_sizes = sample_sizes.filter(
        least("own_values", "baseline_values") >= MIN_VALUES
    )

    weight = when(col("lag") == 0, col("baseline_values")).otherwise(-col("own_values"))
    cdf_delta = to_wide_decimal("rows") * to_wide_decimal(weight)
    band_window = Window.partitionBy("band", "load")
    band_offset = F.sum("move").over(Window.partitionBy("load").orderBy("band")) - col(
        "move"
    )
    return (
        lookup_join(_explode_baseline_lags(banded_df), sample_sizes, ["load"])
        .withColumn(
            "so_far", F.sum(cdf_delta).over(band_window.orderBy("metric_value"))
        )
        .groupBy("band", "load")
        .agg(
            F.sum(cdf_delta).alias("move"),
            F.min("so_far").alias("low"),
            F.max("so_far").alias("high"),
        )
        .withColumn(
            "gap", greatest(band_offset + col("high"), -band_offset - col("low"))
        )
        .groupBy("load")
        .agg(F.max("gap").alias("gap"))
    )


def _expand_days_by_lags(days: Iterable[date], direction: int) -> list[date]:
    return sorted(
        {
            day + timedelta(direction * lag)
            for day in days
            for lag in (0, *BASELINE_LAG_DAYS)
        }
    )


def _sum_if(condition: Column, col_name: str) -> Column:
    return F.sum(when(condition, col(col_name)))


def _exceeds_ratio(part: Column, total: Column, threshold: Fraction) -> Column:
    return part * threshold.denominator > total * threshold.numerator
