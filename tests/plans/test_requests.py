import json

import pytest

from tallymill.plans.metrics.requests import (
    STANDARD_REQUESTS,
    MetricRequest,
    RequestError,
    evaluate_requests,
    load_requests,
    run_metric_requests,
)
from tests.support.compare import assert_same_rows, run_reference_sql
from tests.support.tables import (
    METRIC_CATALOGUE,
    FAULTS,
    HEAT,
    ORDERS,
    VISITS,
    at,
    make_metric,
    reading,
    site_change,
    make_term,
)


@pytest.fixture
def input_dir(tables):
    app_tags = [{"tag_key": " Channel", "tag_value": "app"}]
    return tables(
        readings=[
            reading(1, VISITS, "01-01 10:20", 1),
            reading(1, VISITS, "01-01 10:20", 100, received="01-05", tags=app_tags),
            reading(1, ORDERS, "01-01 10:40", 10),
            reading(1, FAULTS, "01-01 11:00", 4),
            reading(1, VISITS, "02-01", 150),
            reading(2, VISITS, "02-01", 50),
        ],
        sites=[{"site_id": 1, "site_name": "mill"}],
        site_changes=[
            site_change(1, "insert", "01-01", "north"),
            site_change(1, "update", "02-01", "south"),
        ],
        metric_defs=[
            *METRIC_CATALOGUE,
            make_metric(10, "net", "derived"),
            make_metric(11, "endless", "derived"),
        ],
        metric_terms=[
            make_term(10, ORDERS, 1),
            make_term(10, FAULTS, -0.5),
            make_term(11, 11, 1),
        ],
    )


def test_formulas_filters_breakdowns_and_grains(spark, input_dir):
    growth_formula = "sum(visits) / lag(sum(visits)) OVER (PARTITION BY site_id ORDER BY period_start)"
    requests = [
        MetricRequest(
            "rate", "sum(orders) / sum(VISITS)", by=["territory"], grain="all"
        ),
        MetricRequest("derived", "sum(net)", grain="30 minutes"),
        MetricRequest(
            "tagged", "max(visits)", where="tags['channel'] = 'app'", grain="hour"
        ),
        MetricRequest(
            "growth", growth_formula, where="site_name = 'mill'", by=["site_id"]
        ),
    ]
    assert_same_rows(
        evaluate_requests(spark, input_dir, requests),
        [
            ("rate", None, '{"territory":"north"}', 2, 0.1, None),
            ("rate", None, '{"territory":"south"}', 1, None, None),
            ("rate", None, '{"territory":null}', 1, None, None),
            ("derived", at("01-01 10:30"), "{}", 1, 10, None),
            ("derived", at("01-01 11:00"), "{}", 1, -2, None),
            ("tagged", at("01-01 10:00"), "{}", 1, 100, None),
            ("growth", at("01-01"), '{"site_id":1}', 1, None, None),
            ("growth", at("02-01"), '{"site_id":1}', 1, 1.5, None),
        ],
    )


def test_metrics_are_pivoted_to_columns_for_formulas_and_filters(spark, tables):
    crew_tags = [{"tag_key": "crew", "tag_value": "a"}]
    input_dir = tables(
        readings=[
            *(reading(1, VISITS, f"01-01 {time}", 50) for time in ("08:00", "16:00")),
            reading(1, ORDERS, "01-01 09:00", 10, tags=crew_tags),
            reading(1, FAULTS, "01-01 10:00", 4),
            *(
                reading(1, metric_id, "01-02", value)
                for metric_id, value in [(VISITS, 20), (ORDERS, 2)]
            ),
            *(
                reading(1, HEAT, f"01-01 0{hour}:00", value)
                for hour, value in enumerate([10, 30, 500])
            ),
        ],
        metric_defs=[*METRIC_CATALOGUE, make_metric(10, "net", "derived")],
        metric_terms=[make_term(10, ORDERS, 1), make_term(10, FAULTS, -0.5)],
    )
    noop_filter = "coalesce(site_name, tags['visits'], '') <> 'visits' -- visits"
    expected = {
        MetricRequest("difference", "sum(visits - orders)"): (5, 108),
        MetricRequest("filtered", "sum(orders) / sum(visits)", where="visits > 50"): (
            3,
            0.1,
        ),
        MetricRequest("literal", "sum(orders) / count(*)", where=noop_filter): (2, 6),
        MetricRequest("other_tag", "sum(visits - orders)", where="tags['x'] IS NULL"): (
            5,
            108,
        ),
        MetricRequest("mean_net", "avg(net)"): (3, 5),
        MetricRequest("best_net", "max(net)"): (3, 8),
        MetricRequest("per_point", "max(visits)", base="instant"): (3, 50),
        MetricRequest("afternoon", "sum(visits)", where="hour(observed_at) >= 12"): (
            1,
            50,
        ),
        MetricRequest("peak", "max(heat)", valid_only=True): (2, 30),
        MetricRequest("mixed", "sum(orders * heat)", valid_only=True): (4, 200),
    }
    assert_same_rows(
        evaluate_requests(spark, input_dir, list(expected)).drop(
            "period_start", "breakdown"
        ),
        [(request.name, *values, None) for request, values in expected.items()],
    )


def test_requests_match_reference_sql_of_builtin_reports(spark, awkward_dir):
    requests = [
        MetricRequest("territory", "sum(orders)", by=["territory"]),
        MetricRequest("site_id", "sum(derived_32)", by=["site_id"]),
    ]
    results = {request.name: [] for request in requests}
    for row in evaluate_requests(spark, awkward_dir, requests).collect():
        group = json.loads(row.breakdown)[row.request]
        results[row.request].append((group, row.period_start.date(), row.value))

    totals = run_reference_sql("metrics_by_territory_as_of", awkward_dir)
    derived = run_reference_sql("derived_metric_values", awkward_dir)
    assert_same_rows(
        results["territory"],
        [
            (territory, month, total)
            for territory, metric_id, month, *_, total in totals
            if metric_id == ORDERS
        ],
    )
    assert_same_rows(
        results["site_id"],
        [
            (site, month, value)
            for metric_id, site, month, _, value in derived
            if metric_id == 32
        ],
    )


def test_invalid_requests_return_errors_without_failing_valid_ones(
    spark, input_dir, tmp_path
):
    invalid_requests = {
        "names no metric": {"formula": "sum(vists)"},
        "UNRESOLVED_COLUMN": {"formula": "sum(visits)", "by": ["colour"]},
        "PARSE_SYNTAX_ERROR": {"formula": "sum(visits"},
        "MISSING_AGGREGATION": {"formula": "visits"},
        "fortnight": {"formula": "sum(visits)", "grain": "fortnight"},
        "DIVIDE_BY_ZERO": {"formula": "sum(visits) / (0 * sum(visits))"},
        "`observed_at`": {
            "formula": "sum(visits)",
            "by": ["hour(observed_at)"],
            "base": "day",
        },
        "circular": {"formula": "sum(endless)"},
    }
    valid_request = {"name": "good", "formula": "sum(visits)", "grain": "year"}
    path = tmp_path / "requests.json"
    path.write_text(
        json.dumps(
            [
                valid_request,
                *({"name": name} | spec for name, spec in invalid_requests.items()),
            ]
        )
    )

    results = run_metric_requests(spark, input_dir, requests_file=str(path)).collect()
    assert [(row.request, row.value) for row in results if not row.error] == [
        ("good", 300)
    ]
    assert {row.request for row in results if row.request in (row.error or "")} == set(
        invalid_requests
    )


@pytest.mark.parametrize(
    "text", ["[", '[{"name": "x", "formla": "1"}]', '{"name": "x"}']
)
def test_rejects_malformed_requests_file(tmp_path, text):
    (tmp_path / "requests.json").write_text(text)
    with pytest.raises(RequestError, match="not a list of requests"):
        load_requests(str(tmp_path / "requests.json"))


def test_all_standard_requests_return_results(spark, sample_dir):
    results = run_metric_requests(spark, sample_dir).filter("value > 0").collect()
    assert {row.request for row in results} == {
        request.name for request in STANDARD_REQUESTS
    }
