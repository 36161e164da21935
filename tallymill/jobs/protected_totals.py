"""Monthly totals for external release, with cell suppression to protect individual sites."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, grouping_id, row_number, when

from tallymill.functions import all_not_null, first_matching_condition
from tallymill.functions.times import month_of
from tallymill.operators.asof import as_of_join
from tallymill.operators.latest import get_latest_per_key
from tallymill.operators.points import compute_monthly_totals
from tallymill.operators.sites import SITE_ATTRIBUTES
from tallymill.operators.suppression import find_recoverable_cells, with_hidden
from tallymill.plans.inputs import read_flows
from tallymill.sources.inputs import read_table
from tallymill.sources.stored import TableSpec
from tallymill.sources.workspace import materialize, resolve_output_dir, scratch_scope

_TABLE_KEY = ("metric_id", "metric_month")
_AGGREGATE_COLUMNS = (
    "metric_id bigint, metric_month date, grain int, territory string, tier string, "
    "site_count bigint"
)
PROTECTED_TOTALS = TableSpec(
    "protected_totals",
    f"{_AGGREGATE_COLUMNS}, is_sensitive boolean, published_value decimal(28,3)",
    partition_by="metric_month",
)
HIDDEN_TOTALS = TableSpec(
    "internal_hidden_totals",
    f"{_AGGREGATE_COLUMNS}, total_value decimal(28,3), reason string",
)


def publish_protected_totals(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    min_sites: int = 3,
    dominant_percent: int = 80,
) -> DataFrame:
    """Publish monthly flow totals by territory and tier, suppressing cells that disclose a site.

    Sites are grouped by their attributes as of month end. `grain` is 0 for a single territory and
    tier, 1 for all tiers, 2 for all territories and 3 for the grand total. A cell is sensitive if
    it has fewer than `min_sites` sites, or one site contributes over `dominant_percent` of it.
    Secondary suppression prevents recovering these cells by subtraction. It hides no more cells
    than needed, and prefers small cells to large ones or totals.

    Nothing is published unless the suppression is verified. The release overwrites the previous
    one and omits suppressed values. Those are written with their reasons to a separate table,
    which must stay internal.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    sensitivity_rules = {
        "few_sites": col("site_count") < min_sites,
        "dominant_site": 100 * col("largest") > dominant_percent * col("total_value"),
    }
    cells = _compute_aggregates(spark, input_dir).withColumn(
        "reason", first_matching_condition(sensitivity_rules)
    )
    release_table = PROTECTED_TOTALS.at(spark, output_dir)
    with scratch_scope():
        cells = with_hidden(
            cells.withColumn("is_sensitive", all_not_null("reason")), _TABLE_KEY
        )
        cells = materialize(cells.hint("rebalance", "metric_month"))
        if not find_recoverable_cells(cells, _TABLE_KEY).isEmpty():
            raise RuntimeError(
                "a sensitive total could be recovered, so nothing was published"
            )
        suppressed_cells = cells.filter("is_hidden").fillna(
            {"reason": "covers_another"}
        )
        HIDDEN_TOTALS.at(spark, output_dir).replace(suppressed_cells)
        published_value = when(~col("is_hidden"), col("total_value"))
        release_table.replace(cells.withColumn("published_value", published_value))
    return release_table.read()


def _compute_aggregates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute all cells and totals with their `row`, `column` and suppression cost (`worth`)."""
    changes = read_table(spark, input_dir, "site_changes").filter(
        all_not_null("site_id", "changed_at")
    )
    month_end_attributes = get_latest_per_key(
        changes.withColumn("month", month_of("changed_at").cast("timestamp_ntz")),
        keys=["site_id", "month"],
        order=["changed_at", "received_at", "change_id"],
        carry=SITE_ATTRIBUTES,
    ).select("site_id", "month", *SITE_ATTRIBUTES)
    totals = compute_monthly_totals(read_flows(spark, input_dir))
    totals = materialize(
        totals.withColumn("month", col("metric_month").cast("timestamp_ntz"))
    )

    cost_window = Window.partitionBy(*_TABLE_KEY).orderBy(
        "grain", "total_value", *SITE_ATTRIBUTES
    )
    return (
        as_of_join(totals, month_end_attributes, ["site_id"], "month", "month")
        .groupingSets(
            [
                (*_TABLE_KEY, *dimensions)
                for dimensions in (SITE_ATTRIBUTES, ["territory"], ["tier"], [])
            ],
            *_TABLE_KEY,
            *SITE_ATTRIBUTES,
        )
        .agg(
            grouping_id().cast("int").alias("grain"),
            count("*").alias("site_count"),
            F.sum("total_value").cast("decimal(28,3)").alias("total_value"),
            F.max("total_value").alias("largest"),
        )
        .withColumns(
            {
                "row": concat_ws(":", col("grain").bitwiseAND(2), "territory"),
                "column": concat_ws(":", col("grain").bitwiseAND(1), "tier"),
                "worth": row_number().over(cost_window),
            }
        )
    )
