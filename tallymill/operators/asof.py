"""As-of (point-in-time) join of facts to versioned records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, last, lit, max_by, struct, when

from tallymill.functions import all_not_null
from tallymill.operators.skew import find_hot_keys, with_time_slice


def as_of_join(
    facts: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    fact_time: str,
    version_time: str,
) -> DataFrame:
    """Join each fact to the attributes of its key's latest version at or before `fact_time`.

    The attributes are null if there is no such version. Keys and times must be non-null, and
    `versions` must have at most one row per key and time.

    Facts and versions are unioned into one sorted timeline per key, which avoids a range join. A
    hot key's timeline is split into time slices that are sorted by separate tasks, and each slice
    is seeded with the version in effect at its start.
    """
    attributes = [
        name for name in versions.columns if name not in (*keys, version_time)
    ]
    timeline = facts.withColumn("_is_fact", lit(True)).unionByName(
        versions.select(
            *keys,
            col(version_time).alias(fact_time),
            struct(*attributes).alias("_version")
        ),
        allowMissingColumns=True,
    )
    sliced = with_time_slice(timeline, find_hot_keys(timeline, keys), fact_time)
    seed_versions = _get_versions_at_slice_start(
        sliced.filter(all_not_null("_slice")), keys, fact_time
    )

    # Nulls sort first, so a seed row leads its slice and a version precedes facts at the same time.
    fill_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(fact_time, "_is_fact")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        sliced.unionByName(seed_versions, allowMissingColumns=True)
        .withColumn("_version", last("_version", ignorenulls=True).over(fill_window))
        .filter("_is_fact")
        .select(*facts.columns, "_version.*")
    )


def _get_versions_at_slice_start(
    sliced: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    version_time = when(col("_version").isNotNull(), col(time_col))
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sliced.groupBy(*keys, "_slice")
        .agg(max_by("_version", version_time).alias("_version"))
        .withColumn(
            "_version", last("_version", ignorenulls=True).over(preceding_window)
        )
    )
