"""Evaluation of user-defined metric requests.

Requests consist of Spark SQL expressions, which Spark parses and optimises; like any SQL, they
should come from trusted authors. They are evaluated against one row per site and base period,
with these columns:

- every metric code the request references. A flow holds its sum over the period, a derived metric
  its weighted sum of flows, a gauge its mean and a counter its last value; null without points;
- `site_id`, `period_start` of the request's grain and `base_start` of the base period;
- `observed_at`, if the base is 'instant';
- `site_name`, `parent_site_id` and `opened_on` from the `sites` table;
- `territory` and `tier` as of the observation time, and `tags`, a map such as `tags['channel']`.
  Any of these that the request references become additional grouping keys.
"""

import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from pathlib import Path

from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, to_json, trunc, window

from tallymill.functions.times import day_of
from tallymill.plans.metrics.request_rows import (
    DIMENSION_COLUMNS,
    Metric,
    read_enriched_points,
    is_metric_input,
    find_metrics,
    pivot_metrics,
)
from tallymill.plans.scope import ALL_DAYS, Scope
from tallymill.sources.workspace import materialize

CALENDAR_GRAINS = ("week", "month", "quarter", "year")
_RESULT_COLUMN_TYPES = {
    "request": "string",
    "period_start": "timestamp_ntz",
    "breakdown": "string",
    "point_count": "bigint",
    "value": "double",
    "error": "string",
}

# Captures column names. Strings, comments, fields and function names are matched only to skip them.
_IDENTIFIER_PATTERN = re.compile(
    r"""'(?:[^'\\]|\\.)*' | "(?:[^"\\]|\\.)*" | --[^\n]* | /\*.*?\*/ | \.\s*\w+ | \w+\s*\(
    | (?P<name>\w+|`[^`]+`) (?:\[['"](?P<key>[\w -]+)['"]\])?""",
    re.DOTALL | re.VERBOSE,
)


class RequestError(ValueError):
    """Raised when a metric request is invalid."""


@dataclass(frozen=True)
class MetricRequest:
    """A metric query, such as `try_divide(sum(web_orders), sum(web_visits))` by territory and week.

    `formula` is an aggregate expression, optionally used in window functions over `period_start`.
    `where` filters rows and `by` lists the grouping expressions. `grain` is 'all', 'year',
    'quarter', 'month', 'week', 'day', 'hour' or a fixed duration such as '15 minutes'.

    `base` is the period of one input row: a grain, or 'instant' for each observation time. Base
    periods are split at `grain` boundaries. The default is 'day', so `avg(web_visits)` is per site
    and day, or 'instant' if the request references `observed_at` or only gauges and counters.
    `valid_only` excludes points outside their metric's range.
    """

    name: str
    formula: str
    where: str = "true"
    by: Sequence[str] = ()
    grain: str = "month"
    base: str | None = None
    valid_only: bool = False

    def names(self) -> set[str]:
        """Return the identifiers in the request's expressions that may be column names."""
        return {name for name, _ in self._references()}

    def tag_keys(self) -> list[str] | None:
        """Return the keys looked up in `tags`, or None if `tags` is used in any other way."""
        keys = [key for name, key in self._references() if name == "tags"]
        return keys if all(keys) else None

    def _references(self) -> list[tuple[str, str]]:
        matches = (
            match
            for expr in (self.formula, self.where, *self.by)
            for match in _IDENTIFIER_PATTERN.findall(expr)
        )
        return [(name.strip("`").lower(), key) for name, key in matches if name]


STANDARD_REQUESTS = (
    MetricRequest(
        "orders_per_visit",
        "try_divide(sum(web_orders), sum(web_visits))",
        by=["territory"],
        grain="week",
    ),
    MetricRequest(
        "purchases_by_tier", "sum(purchases)", where="tier <> 'pilot'", by=["tier"]
    ),
    MetricRequest(
        "page_load_by_channel",
        "avg(page_load)",
        where="page_load >= 0",
        by=["tags['channel']"],
        grain="day",
    ),
    MetricRequest(
        "yield_by_site",
        "try_divide(sum(good_units), sum(units_made))",
        by=["site_id", "site_name"],
        grain="quarter",
    ),
)


def run_metric_requests(
    spark: SparkSession,
    input_dir: str,
    *,
    requests_file: str | None = None,
    scope: Scope = ALL_DAYS,
) -> DataFrame:
    """Run metric requests with any formula, filter, breakdown and time grain.

    `requests_file` is a local JSON file containing a list of objects with the fields of
    `MetricRequest`. If it is omitted, `STANDARD_REQUESTS` is used.
    """
    requests = load_requests(requests_file) if requests_file else STANDARD_REQUESTS
    return evaluate_requests(spark, input_dir, requests, scope)


def load_requests(path: str) -> list[MetricRequest]:
    """Load metric requests from a local JSON file."""
    try:
        return [MetricRequest(**entry) for entry in json.loads(Path(path).read_bytes())]
    except (TypeError, ValueError) as error:
        raise RequestError(f"{path} is not a list of requests: {error}") from error


def evaluate_requests(
    spark: SparkSession,
    input_dir: str,
    requests: Sequence[MetricRequest],
    scope: Scope = ALL_DAYS,
) -> DataFrame:
    """Return one `value` per `request`, `period_start` and `breakdown` (a JSON object).

    A request that is invalid or hits a data error, such as division by zero, yields a single row
    with the `error` and does not stop the others. The points are materialized once for all
    requests, with only the metrics and joins they need.
    """
    if not requests:
        raise RequestError("there are no requests to answer")
    names = set().union(*(request.names() for request in requests))
    metrics = find_metrics(spark, input_dir, names)
    points = materialize(
        read_enriched_points(spark, input_dir, metrics.values(), names, scope)
    )

    results = []
    for request in requests:
        try:
            result = materialize(_evaluate_request(request, points, metrics))
        except (PySparkException, RequestError) as error:
            if not _is_request_error(error):
                raise
            result = spark.range(1).select(
                lit(str(error).strip().splitlines()[0]).alias("error")
            )
        results.append(
            _conform_to_result_schema(result.withColumn("request", lit(request.name)))
        )
    return reduce(DataFrame.unionByName, results)


def _evaluate_request(
    request: MetricRequest, points: DataFrame, metrics: Mapping[str, Metric]
) -> DataFrame:
    group_cols = [F.expr(expr) for expr in request.by]
    breakdown = struct(
        *(column.alias(expr) for column, expr in zip(group_cols, request.by))
    )
    return (
        _rows(request, points, metrics)
        .filter(request.where)
        .groupBy("period_start", *group_cols)
        .agg(
            to_json(breakdown, {"ignoreNullFields": "false"}).alias("breakdown"),
            F.sum("_points").alias("point_count"),
            F.expr(request.formula).cast("double").alias("value"),
        )
        .select("period_start", "breakdown", "point_count", "value")
    )


def _rows(
    request: MetricRequest, points: DataFrame, metrics: Mapping[str, Metric]
) -> DataFrame:
    names = request.names()
    used_metrics = {code: metrics[code] for code in sorted(names) if code in metrics}
    if not used_metrics:
        raise RequestError("the request names no metric of the catalogue")
    if unresolved := [
        code for code, metric in used_metrics.items() if not metric.weights
    ]:
        raise RequestError(
            f"the definition of {', '.join(unresolved)} is incomplete or circular"
        )

    default_to_daily = "observed_at" not in names and any(
        metric.adds_up for metric in used_metrics.values()
    )
    base_grain = request.base or ("day" if default_to_daily else "instant")
    keys = [
        "period_start",
        "base_start",
        *sorted(names.intersection([*DIMENSION_COLUMNS, "tags"])),
    ]
    if base_grain == "instant":
        keys.append("observed_at")
    points_with_periods = (
        points.filter(
            is_metric_input(used_metrics.values())
            & (col("is_valid") | (not request.valid_only))
        )
        .withColumn("period_start", _period_start(request.grain))
        .withColumn("base_start", _period_start(base_grain))
    )
    return pivot_metrics(points_with_periods, used_metrics, keys, request.tag_keys())


def _is_request_error(error: PySparkException | RequestError) -> bool:
    """Return whether the request caused the error, as opposed to a cluster or storage failure.

    SQLSTATE class 22 covers data exceptions, which count as request errors.
    """
    if isinstance(error, (AnalysisException, RequestError)):
        return True
    return (error.getSqlState() or "").startswith("22")


def _period_start(grain: str) -> Column:
    if grain == "all":
        return lit(None).cast("timestamp_ntz")
    if grain == "instant":
        return col("observed_at")
    if grain in CALENDAR_GRAINS:
        return trunc(day_of("observed_at"), grain).cast("timestamp_ntz")
    return window("observed_at", f"1 {grain}" if grain.isalpha() else grain)["start"]


def _conform_to_result_schema(result: DataFrame) -> DataFrame:
    missing_cols = {
        name: lit(None) for name in _RESULT_COLUMN_TYPES if name not in result.columns
    }
    typed_cols = [
        col(name).cast(data_type) for name, data_type in _RESULT_COLUMN_TYPES.items()
    ]
    return result.withColumns(missing_cols).select(typed_cols)
