"""Hot key detection and skew-tolerant joins."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DateType, NumericType, TimestampNTZType

from tallymill.functions import all_not_null, temp_column_name
from tallymill.functions.times import DAY, floor_time

# These three session settings control partitioning only; they never affect results.
# A key with more rows than this is treated as a hot key.
HOT_KEY_ROWS_SETTING = "spark.tallymill.heavyKeyRows"
DEFAULT_HOT_KEY_ROWS = 20_000
# Maximum time range of a key's history that a single task sorts.
SLICE_SETTING = "spark.tallymill.sliceSeconds"
DEFAULT_SLICE_SECONDS = 3600
# Target number of rows per task for steps that hold their rows in memory.
TASK_ROWS_SETTING = "spark.tallymill.taskRows"
DEFAULT_TASK_ROWS = 300_000

# Cap the hot key list so that it can be broadcast. A key beyond the cap is treated as a regular
# key, and accounts for less than 1/10,000 of the rows.
MAX_HEAVY_KEYS = 10_000
MAX_SALTS = 10_000


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the maximum number of rows of a single key to assign to one task."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows, across all keys, for a task to hold in memory."""
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    if rows_per_task < 1:
        raise ValueError(f"{TASK_ROWS_SETTING} must be at least 1")
    return rows_per_task


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of tasks needed to hold `row_count` rows and keep all cores busy.

    By default, Spark sizes tasks by compressed bytes and caps their number at the session's
    shuffle partition count, so a single task may have to sort many millions of rows.
    """
    return max(
        spark.sparkContext.defaultParallelism, -(-row_count // get_rows_per_task(spark))
    )


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the hot keys in `rows`, each with the number of `_parts` to split it into."""
    threshold = get_hot_key_threshold(rows.sparkSession)
    num_parts = least(ceil(col("_rows") / threshold), lit(MAX_SALTS))
    return (
        rows.groupBy(*keys)
        .agg(count("*").alias("_rows"))
        .filter(col("_rows") > threshold)
        .orderBy(desc("_rows"), *keys)
        .limit(MAX_HEAVY_KEYS)
        .select(*keys, num_parts.alias("_parts"))
    )


def broadcast_join_hot_keys(
    rows: DataFrame, hot_keys: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Broadcast-join a table with one row per hot key to `rows`. The join is null-safe."""
    join_key = struct(*keys)
    lookup = hot_keys.withColumn("_key", join_key).drop(*keys)
    return (
        rows.withColumn("_key", join_key)
        .join(broadcast(lookup), "_key", how)
        .drop("_key")
    )


def get_slice_width(spark: SparkSession) -> timedelta:
    """Return the width of the time slices that split long series. Slices never cross midnight."""
    width = timedelta(
        seconds=int(spark.conf.get(SLICE_SETTING, str(DEFAULT_SLICE_SECONDS)))
    )
    if width <= timedelta(0) or DAY % width:
        raise ValueError(f"{SLICE_SETTING} must divide a day evenly")
    return width


def with_time_slice(rows: DataFrame, heavy: DataFrame, time: str) -> DataFrame:
    """Add `_slice`: the start of the row's time slice for hot keys in `heavy`, otherwise null."""
    keys = [name for name in heavy.columns if name != "_parts"]
    slice_start = when(
        all_not_null("_parts"), floor_time(time, get_slice_width(rows.sparkSession))
    )
    return (
        broadcast_join_hot_keys(rows, heavy, keys)
        .withColumn("_slice", slice_start)
        .drop("_parts")
    )


def lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed fact table to a lookup table with few rows per key.

    Uses a broadcast join if `lookup` is within the session's threshold, otherwise a salted join.
    """
    if can_broadcast(lookup):
        return facts.join(broadcast(lookup), list(keys), how)
    return salted_join(facts, lookup, keys, how)


def salted_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join by salting the hot keys in `facts` and replicating their `lookup` rows for each salt.

    The salt is a hash of the fact's numeric and temporal columns, so it is deterministic across
    task retries and avoids reading string and array columns just for salting.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the copied lookup rows")
    hot_keys = find_hot_keys(facts, keys)
    num_salts = coalesce("_parts", lit(1))
    salted = broadcast_join_hot_keys(facts, hot_keys, keys).withColumn(
        "_salt", pmod(xxhash64(*_select_salt_columns(facts, keys)), num_salts)
    )
    replicated = broadcast_join_hot_keys(lookup, hot_keys, keys).withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted.drop("_parts")
        .join(replicated.drop("_parts"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def lookup_as_struct(
    rows: DataFrame, key: Column, lookup: DataFrame
) -> tuple[DataFrame, Column]:
    """Left-join `lookup` as a single struct, matching its `key` column to the `key` expression.

    Returns the joined DataFrame and the struct column, which the caller must drop after use.
    `lookup` has one row per key, so adaptive query execution can split a hot key across tasks.
    """
    struct_name = temp_column_name()
    key_name = temp_column_name()
    struct_col = col(struct_name)
    lookup_structs = lookup.select(struct("*").alias(struct_name))
    # Project the join key first, so it is computed once and its inputs need not be shuffled.
    joined = rows.withColumn(key_name, key).join(
        lookup_structs, col(key_name) == struct_col["key"], "left"
    )
    return joined.drop(key_name), struct_col


def can_broadcast(table: DataFrame) -> bool:
    """Return whether the estimated size of `table` is within the session's broadcast threshold."""
    size = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return int(str(size)) <= threshold


def _select_salt_columns(facts: DataFrame, keys: Sequence[str]) -> list[str]:
    fixed_width_types = (NumericType, DateType, TimestampNTZType)
    names = [
        field.name
        for field in facts.schema
        if isinstance(field.dataType, fixed_width_types)
    ]
    return [name for name in names if name not in keys] or facts.columns
