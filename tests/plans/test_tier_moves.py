"""Test tier move effect estimates against a known injected effect and a brute-force reference."""

from collections import defaultdict
from datetime import timedelta
from itertools import product
from math import hypot, log
from random import Random
from statistics import fmean

import pytest

from tallymill.plans.metrics.tier_moves import estimate_tier_move_effects
from tests.support.compare import assert_same_rows
from tests.support.settings import LARGE_SCALE_SETTINGS
from tests.support.tables import ORDERS, VISITS, at, reading, site_change

SITES = range(60)
FLOWS = (VISITS, ORDERS)
WEEKS = range(8)


def day(offset):
    """Return the timestamp `offset` days after January 1, a Monday."""
    return at("01-01") + timedelta(offset)


def test_recovers_injected_effect_controlling_for_seasonality_and_site_size(
    spark, tables
):
    move_weeks = {1: 3, 2: 4}
    changes = [
        site_change(site, "insert", day(-99), tier="small") for site in (1, 2, 3, 4)
    ]
    changes += [
        site_change(site, "update", day(7 * move_weeks[site]), tier="big")
        for site in move_weeks
    ]
    changes += [site_change(3, "update", day(22), territory="north", tier="small")]
    readings = [
        reading(
            site,
            VISITS,
            day(7 * week),
            site * season * (1 + (week >= move_weeks.get(site, 9))),
        )
        for site in (1, 2, 3, 4)
        for week, season in enumerate([5, 9, 4, 8, 3, 7, 6])
    ]
    result = estimate_tier_move_effects(
        spark, tables(readings=readings, site_changes=changes)
    )
    expected = [
        ("small", "big", week_no, 2, 2, log(2) * (week_no >= 0), 0)
        for week_no in (-2, 0, 1, 2)
    ]
    assert_same_rows(result, expected)


def brute_force_tier_moves(daily_totals, tier_changes, window_weeks):
    """Yield the expected difference-in-differences estimates, computed in plain Python.

    `daily_totals` maps each series to its totals and `tier_changes` maps each site to its new
    tiers, both keyed by day offset.
    """

    def get_log_mean(site, flow, week):
        totals = [
            value
            for offset, value in daily_totals[site, flow].items()
            if offset // 7 == week
        ]
        return log(fmean(totals)) if sum(totals) else None

    def get_transition(site, week):
        """Return (old tier, new tier), or None unless the site stayed or moved once, in `week`."""
        days = range(7 * (week - window_weeks), 7 * (week + window_weeks + 1))
        tiers = [
            tier_changes[site][max(d for d in tier_changes[site] if d <= offset)]
            for offset in days
        ]
        change_weeks = [
            offset // 7 for offset, a, b in zip(days[1:], tiers, tiers[1:]) if a != b
        ]
        return (
            (tiers[0], tiers[-1])
            if None not in tiers and change_weeks in ([], [week])
            else None
        )

    pairs_by_key = defaultdict(list)
    for flow, week, week_no in product(
        FLOWS, range(9), set(range(-window_weeks, window_weeks + 1)) - {-1}
    ):
        groups = defaultdict(dict)
        for site in SITES:
            before = get_log_mean(site, flow, week - 1)
            after = get_log_mean(site, flow, week + week_no)
            if None not in (before, after, get_transition(site, week)):
                groups[get_transition(site, week)][site] = after - before
        for (old, new), treated in groups.items():
            if old != new and (old, old) in groups:
                pairs_by_key[old, new, week_no] += [
                    (*item, groups[old, old]) for item in treated.items()
                ]

    for key, pairs in pairs_by_key.items():
        effect = fmean(delta - fmean(controls.values()) for _, delta, controls in pairs)
        influence = defaultdict(float)
        for site, delta, controls in pairs:
            influence[site] += delta - fmean(controls.values()) - effect
            for control in controls:
                influence[control] -= (
                    controls[control] - fmean(controls.values())
                ) / len(controls)
        treated_sites = {pair[0] for pair in pairs}
        control_sites = {control for pair in pairs for control in pair[2]}
        std_error = (
            hypot(*influence.values()) / len(pairs) if len(treated_sites) > 1 else None
        )
        yield *key, len(treated_sites), len(control_sites), effect, std_error


@pytest.mark.parametrize("reach, settings", [(2, {}), (1, LARGE_SCALE_SETTINGS)])
def test_random_histories_match_brute_force(
    spark, tables, use_settings, reach, settings
):
    use_settings(settings)
    rng = Random(reach)
    tier_choices = ["a", "a", "a", "b", "b", "c", None]
    daily_totals = {
        series: {
            offset: rng.randrange(5) ** 2
            for offset in rng.sample(range(7 * len(WEEKS)), 20)
        }
        for series in product(SITES, FLOWS)
    }
    tier_changes = {
        site: {
            offset: rng.choice(tier_choices)
            for offset in [-99, *rng.sample(range(56), site % 3)]
        }
        for site in SITES
    }
    readings = [
        reading(*series, day(offset + day_fraction), value / 2)
        for series in daily_totals
        for (offset, value), day_fraction in product(
            daily_totals[series].items(), (0, 0.5)
        )
    ]
    changes = [
        site_change(site, "update" if tier else "delete", day(offset), tier=tier or "a")
        for site in SITES
        for offset, tier in tier_changes[site].items()
    ]
    input_dir = tables(readings=readings * 2, site_changes=changes * 2)
    expected = list(brute_force_tier_moves(daily_totals, tier_changes, reach))
    assert sum(row[-1] is not None for row in expected) >= 4
    assert_same_rows(
        estimate_tier_move_effects(spark, input_dir, weeks=reach), expected
    )
