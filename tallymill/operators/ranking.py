"""Rank rows within groups that are too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lag, spark_partition_id, when

from tallymill.sources.workspace import materialize


def with_rank(
    df: DataFrame,
    keys: Sequence[str],
    score_col: str,
    member: str,
    summed: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add each row's `rank` within its key: 1 plus the number of rows with a lower `score_col`.

    Also adds the key's `group_size` and `group_sum`, the total of column `summed`.

    Rows are split into similarly sized range partitions (bands), ranked within each, and offset by
    the row count of the preceding partitions. `member` uniquely identifies a row within its key, so
    even a very large tie is spread across partitions. Keys and scores must be non-null. By default
    Spark chooses the number of partitions.
    """
    order = [*keys, score_col, member]
    repartitioned = (
        df.repartitionByRange(num_partitions, *order)
        if num_partitions
        else df.repartitionByRange(*order)
    )
    # Range boundaries are sampled, so materialize to keep partition IDs stable across both uses.
    partitioned = materialize(repartitioned.withColumn("_band", spark_partition_id()))
    partition_window = Window.partitionBy(*keys, "_band").orderBy(score_col)
    ranked = partitioned.withColumn("_band_rank", F.rank().over(partition_window))

    offsets = _compute_band_offsets(ranked, keys, score_col, summed)
    rank = when(col(score_col) == col("_low"), col("_low_rank")).otherwise(
        col("_before") + col("_band_rank")
    )
    return ranked.join(offsets, [*keys, "_band"]).select(
        *df.columns, rank.alias("rank"), "group_size", "group_sum"
    )


def _compute_band_offsets(
    ranked: DataFrame, keys: Sequence[str], score_col: str, summed: str
) -> DataFrame:
    """Compute each range partition's row offset (`_before`) and the rank of its lowest score.

    The lowest score may be part of a tie that starts in an earlier partition.
    """
    partition_stats = ranked.groupBy(*keys, "_band").agg(
        count("*").alias("_size"),
        F.sum(summed).alias("_sum"),
        F.min(score_col).alias("_low"),
        F.max(score_col).alias("_high"),
        F.max("_band_rank").alias("_last_rank"),
    )
    group_window = Window.partitionBy(*keys)
    ordered_window = group_window.orderBy("_band")
    max_score_window = Window.partitionBy(*keys, "_high")
    continues_tie = lag("_high").over(ordered_window) == col("_low")
    tied_rank = when(continues_tie, lag("_high_rank").over(ordered_window))
    return (
        partition_stats.withColumn(
            "_before", F.sum("_size").over(ordered_window) - col("_size")
        )
        .withColumn(
            "_high_rank",
            F.min(col("_before") + col("_last_rank")).over(max_score_window),
        )
        .select(
            *keys,
            "_band",
            "_before",
            "_low",
            coalesce(tied_rank, col("_before") + 1).alias("_low_rank"),
            F.sum("_size").over(group_window).alias("group_size"),
            F.sum("_sum").over(group_window).alias("group_sum"),
        )
    )
