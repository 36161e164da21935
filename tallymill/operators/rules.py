"""Apply threshold alert rules to measurements."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit, when

from tallymill.functions import all_not_null
from tallymill.operators.skew import lookup_join


def apply_alert_rules(measurements: DataFrame, alert_rules: DataFrame) -> DataFrame:
    """Return one row per measurement and matching rule, with the rule's columns and `breaches`.

    A rule applies to one metric at one site, or at all sites if its `site_id` is null. Rules with a
    null threshold or an unknown comparator are ignored.
    """
    valid_rules = alert_rules.filter(
        all_not_null("threshold") & col("comparator").isin("above", "below")
    )
    # Join each measurement on both its site scope and the global scope, so it is never paired with
    # other sites' rules. Wrapping the site in an array makes the join key null-safe.
    site_scope = array("site_id")
    global_scope = array(lit(None))
    scoped_rules = valid_rules.withColumn("scope", site_scope).drop("site_id")
    scoped_measurements = measurements.withColumn(
        "scope", explode(array(site_scope, global_scope))
    )

    value = col("metric_value")
    threshold = col("threshold")
    is_upper_limit = col("comparator") == "above"
    is_breach = when(is_upper_limit, value > threshold).otherwise(value < threshold)
    matched = lookup_join(scoped_measurements, scoped_rules, ["metric_id", "scope"])
    return matched.withColumn("breaches", is_breach).drop("scope")
