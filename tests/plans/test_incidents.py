from datetime import timedelta

import pytest

from tallymill.plans.series.incidents import group_alert_incidents
from tests.support.compare import assert_same_rows, run_sql
from tests.support.settings import LARGE_SCALE_SETTINGS
from tests.support.tables import HEAT, VISITS, at, reading, make_rule

BREACHES_SQL = """
    SELECT observed_at, reading_id, site_id, metric_id, parent_site_id
    FROM (
        FROM readings WHERE site_id IS NOT NULL AND observed_at IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY site_id, metric_id, observed_at ORDER BY received_at DESC, reading_id DESC
        ) = 1
    ) p LEFT JOIN sites USING (site_id)
    WHERE EXISTS (
        FROM alert_rules r WHERE r.metric_id = p.metric_id AND (r.site_id = p.site_id) IS NOT FALSE
            AND (comparator = 'above' AND metric_value > threshold
                OR comparator = 'below' AND metric_value < threshold)
    )
    ORDER BY observed_at
"""


def brute_force_incidents(breaches):
    components, recent = {}, []
    for breach in breaches:
        time, _, site, _, parent = breach
        recent = [other for other in recent if time - other[0] <= timedelta(hours=12)]
        neighbors = (
            other for other in recent if other[2] in (site, parent) or other[4] == site
        )
        linked = {id(components[other]): components[other] for other in neighbors}
        merged = {breach}.union(*linked.values())
        components.update(dict.fromkeys(merged, merged))
        recent.append(breach)
    for component in {id(members): members for members in components.values()}.values():
        times, ids, sites, metrics, _ = zip(*component)
        yield min(ids), min(times), max(times), len(ids), len(set(sites)), len(
            set(metrics)
        )


@pytest.mark.parametrize(
    "folder, settings", [("sample_dir", {}), ("awkward_dir", LARGE_SCALE_SETTINGS)]
)
def test_incidents_match_brute_force(spark, request, use_settings, folder, settings):
    input_dir = request.getfixturevalue(folder)
    use_settings(settings)
    expected = brute_force_incidents(run_sql(BREACHES_SQL, input_dir))
    assert_same_rows(group_alert_incidents(spark, input_dir), expected)


def test_sibling_sites_are_linked_only_through_their_parent(spark, tables):
    readings = [
        reading(2, HEAT, "01-01 00:00", 99),
        reading(1, VISITS, "01-01 12:00", 99),
        reading(3, HEAT, "01-02 00:00", 99),
        reading(2, HEAT, "01-02 00:00:01", 99),
    ]
    input_dir = tables(
        readings=readings,
        sites=[{"site_id": site, "parent_site_id": 1} for site in (2, 3)],
        alert_rules=[
            make_rule(rule_id, metric, "above", 50)
            for rule_id, metric in enumerate([HEAT, HEAT, VISITS])
        ],
    )
    assert_same_rows(
        group_alert_incidents(spark, input_dir),
        [
            (readings[0]["reading_id"], at("01-01"), at("01-02"), 3, 3, 2),
            (
                readings[3]["reading_id"],
                at("01-02 00:00:01"),
                at("01-02 00:00:01"),
                1,
                1,
                1,
            ),
        ],
    )
