"""Synthetic input tables with frequent ties, nulls, duplicates and boundary cases.

Values are drawn from small pools to force collisions, and timestamps fall on or next to hour, day
and month boundaries. They include the hour skipped by New York's DST transition on 10 March 2024.
"""

import json
from datetime import timedelta
from math import inf, nan
from random import Random

from tests.support import tables
from tests.support.tables import (
    FAULTS,
    HEAT,
    METER,
    ORDERS,
    VISITS,
    at,
    to_decimal,
    make_metric,
    make_term,
)

SITES = [1, 1, 1, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13, 99, None]
IDLE_SITE = 2
METRICS = [VISITS, VISITS, ORDERS, FAULTS, HEAT, HEAT, METER, 20, 404, None]
VALUES = [-999, -1, 0, 0, 0, 0.001, 5, 5, 5, 7.5, 10, 100, 100.001, 1000, 5000, None]
DOUBLES = [-2.5, 0.0, 0.25, 1.0, 8.0, 100.5, nan, inf, -inf, None]
NAMES = [
    "a,b",
    'say "hi"',
    "back\\slash",
    "two\nlines",
    "cr\r\nlf",
    " padded ",
    "Île 北",
    "",
    None,
]
PARENTS = {
    1: None,
    2: 1,
    3: 2,
    4: 3,
    5: 6,
    6: 7,
    7: 5,
    8: 7,
    9: 9,
    10: 77,
    11: 10,
    12: 8,
    13: 4,
}


def make_edge_case_tables(seed):
    """Generate rows for every input table, as keyword arguments for `write_tables`."""
    generator = _RandomRowGenerator(seed)
    return {
        "readings": generator.log(generator.reading, 2500)
        + generator.daily_series()
        + _make_daily_gauges(),
        "usage_events": generator.log(generator.usage_event, 1200),
        "site_changes": generator.log(generator.site_change, 250),
        "feed_messages": generator.log(generator.message, 500)
        + _make_overlapping_source_rows(),
        "events": generator.log(generator.event, 400),
        "metric_targets": [generator.target() for _ in range(200)],
        "sites": [
            {
                "site_id": site,
                "parent_site_id": parent,
                "site_name": NAMES[site % len(NAMES)],
            }
            for site, parent in PARENTS.items()
        ],
        **_make_catalogue_tables(),
        **generator.sales(),
    }


def _make_daily_gauges():
    """Build two gauge series alongside the daily flows, one of which increases linearly."""
    return [
        tables.reading(
            site, HEAT, at("01-01") + timedelta(day, n), day**power % 97 + n % 2
        )
        for site, power in [(3, 1), (4, 2)]
        for day in range(60)
        for n in range(3)
    ]


def _make_overlapping_source_rows():
    """Build a JSON and a CSV feed message for several days that also have daily flow readings."""
    payloads = []
    for day in (f"2024-01-0{day_of_month}" for day_of_month in range(1, 7)):
        points = [{"metric": "orders", "value": "5"}]
        report = {"site": "3", "at": f"{day}T00:00:00Z", "points": points}
        payloads.append(("json", json.dumps(report)))
        payloads.append(("csv", f"site,day,orders\n3,{day},6"))
    return [
        tables.message(message_id, *payload)
        for message_id, payload in enumerate(payloads)
    ]


def _make_catalogue_tables():
    return {
        "metric_defs": [
            *tables.METRIC_CATALOGUE,
            make_metric(6, "visits", "flow"),
            make_metric(20, None, None, per_metric_id=20),
            *(
                make_metric(metric_id, f"derived_{metric_id}", "derived")
                for metric_id in range(30, 38)
            ),
        ],
        "metric_terms": [
            *(make_term(30, VISITS, 1), make_term(30, VISITS, -1), make_term(30, 6, 2)),
            *(
                make_term(31, 30, 0.5),
                make_term(31, ORDERS, 0.125),
                make_term(32, 31, 2),
                make_term(32, 30, 1),
            ),
            *(
                make_term(33, 33, 1),
                make_term(34, 33, 1),
                make_term(34, FAULTS, 1),
                make_term(35, HEAT, 1),
            ),
            *(
                make_term(36, FAULTS, None),
                make_term(VISITS, ORDERS, 1),
                make_term(None, ORDERS, 1),
            ),
        ],
        "alert_rules": [
            tables.make_rule(1, HEAT, "above", 0, min_points=2, severity="warning"),
            tables.make_rule(2, HEAT, "below", 100, min_points=4),
            tables.make_rule(3, VISITS, "above", 5, site_id=1, min_points=0),
            tables.make_rule(4, 404, "below", 5),
            tables.make_rule(5, VISITS, "ABOVE", 5),
            tables.make_rule(6, VISITS, "above", None),
            tables.make_rule(7, None, "above", 0),
        ],
    }


class _RandomRowGenerator(Random):
    def log(self, make_row, count):
        rows = [make_row() for _ in range(count)]
        rows += self.choices(rows, k=count // 10) + [rows[0]] * 30
        self.shuffle(rows)
        return rows

    def time(self):
        hot_day = self.choice(["01-31", "02-01", "03-09", "03-10"])
        day = (
            at(hot_day)
            if self.random() < 0.6
            else at("01-01") + timedelta(self.randrange(80))
        )
        return day + timedelta(
            hours=self.choice([0, 1, 2, 3, 23]),
            minutes=self.choice([0, 0, 15, 30, 45]),
            microseconds=self.choice([0, 0, 0, 1, -1]),
        )

    def times(self):
        """Return an event time (occasionally None) and the corresponding received time."""
        event_time = self.time()
        delay = timedelta(
            seconds=self.choice([0, 1, 1, 600, 3600, 3600, 3601, -1, 86400 * 9])
        )
        return None if self.random() < 0.03 else event_time, event_time + delay

    def reading(self):
        observed_at, received_at = self.times()
        keys = ["crew", " Crew ", "shift", " ", None]
        values = ["a", "A", "", None]
        entries = [
            {"tag_key": key, "tag_value": value} for key in keys for value in values
        ]
        tags = self.choice([None, self.choices([*entries, None], k=self.randrange(5))])
        site = self.choice(SITES)
        value = 0 if site == IDLE_SITE else self.choice(VALUES)
        return tables.reading(
            site, self.choice(METRICS), observed_at, value, received_at, tags=tags
        )

    def daily_series(self):
        """Generate near-daily flow readings with a level shift every 20 days."""
        rows = []
        for site in (3, 4, 5):
            levels = self.sample([0, 3, 4, 40], k=4)
            for day in self.sample(range(80), k=76):
                noon = at("01-01 12:00") + timedelta(day)
                rows.append(tables.reading(site, ORDERS, noon, levels[day // 20]))
        return rows

    def usage_event(self):
        device = {"platform": self.choice(["phone", "", None]), "app_version": "1.0"}
        return tables.usage_event(
            self.choice([1, 1, 1, 2, 3, None, self.randrange(4, 60)]),
            self.choice(
                [
                    "view",
                    " View ",
                    "cart",
                    "CART",
                    "purchase",
                    "purchase",
                    "error",
                    None,
                ]
            ),
            *self.times(),
            site_id=self.choice(SITES),
            latency_ms=self.choice([-1, 0, 1000, 1001, None, self.randrange(500)]),
            amount=to_decimal(self.choice([None, None, -5, 9.99])),
            page_path=self.choice(["/", "/a", "/b", None]),
            device=self.choice([device, device, None]),
        )

    def site_change(self):
        changed_at, received_at = self.times()
        return tables.site_change(
            self.choice(SITES),
            self.choice(
                ["insert", "update", "update", "update", "delete", "UPDATE", None]
            ),
            changed_at,
            self.choice(["north", "north", "North", "", None]),
            self.choice(["large", "large", None]),
            received_at,
        )

    def target(self):
        return tables.target(
            self.choice(SITES),
            self.choice(METRICS),
            self.choice(["01-01", "01-20", "02-29", "03-01", "06-01", None]),
            self.choice(VALUES),
            self.choice([None, -1, 0, 1, 3]),
            self.choice([None, "01-01", "01-02"]),
        )

    def mostly(self, valid_values, invalid_values):
        return self.choice(valid_values if self.random() < 0.7 else invalid_values)

    def message(self):
        site = self.mostly(["1", "007"], [" 2", "-3", "", "9" * 19])
        day = self.mostly(["2024-02-29", "2024-03-10"], ["2023-02-29", "2024-1-5"])
        columns = range(self.randrange(4))
        codes = [self.mostly(["visits", " HEAT "], ["nothing", ""]) for _ in columns]
        values = [
            self.mostly(["1", "-0.125"], [" 7", "1.", "1e3", "0.0001", ""])
            for _ in columns
        ]
        payload_format = self.choice(["json", "csv"])
        if payload_format == "json":
            timestamp = (
                f"{day}T02:30:00{self.choice(['Z', '+05:30', '-00:45', '', '+0100'])}"
            )
            points = [
                {"metric": code, "value": value} for code, value in zip(codes, values)
            ]
            payload = json.dumps({"site": site, "at": timestamp, "points": points})
        else:
            header = ",".join(["site", "day", *codes])
            line = ",".join([site, day, *values])
            lines = self.choices([line, line, line, header, f"{line},", "", "  "], k=4)
            payload = self.choice(["\n", "\r\n"]).join([header, *lines])
        fuzzed_payload = self.choice(
            [payload] * 6 + [payload[:-1], f"{payload} x", None]
        )
        return tables.message(self.getrandbits(60), payload_format, fuzzed_payload)

    def event(self):
        return {
            "event_id": self.randrange(300),
            "ts": self.times()[0],
            "user_id": self.choice([1, 1, 2, 3, None]),
            "event_type": self.choice(["purchase", "Purchase", "view", None]),
            "value": self.choice(DOUBLES),
        }

    def sales(self):
        line_items = [
            {
                "l_orderkey": self.randrange(220),
                "l_extendedprice": self.choice(DOUBLES),
                "l_discount": self.choice(DOUBLES),
            }
            for _ in range(400)
        ]
        orders = [
            {
                "o_orderkey": key,
                "o_custkey": self.choice(
                    [0, None, self.randrange(25), self.randrange(25)]
                ),
                "o_totalprice": self.choice(DOUBLES),
                "o_orderdate": self.choice(
                    [None, self.time(), self.time() - timedelta(365)]
                ),
            }
            for key in range(200)
        ]
        customers = [
            {
                "c_custkey": key,
                "c_nationkey": self.choice([0, 1, 2, 9, None]),
                "c_mktsegment": self.choice(["TOOLS", "tools", None]),
            }
            for key in range(20)
        ]
        for line_item in line_items:
            line_item["l_shipdate"] = self.choice([None, self.time(), self.time()])
        for order in orders:
            order["o_orderpriority"] = self.choice(["HIGH", "high", None])
        return {
            "lineitem": line_items,
            "orders": orders,
            "customer": customers,
            "nation": [{"n_nationkey": key, "n_regionkey": key} for key in range(3)],
            "region": [
                {"r_regionkey": 0, "r_name": "EAST"},
                {"r_regionkey": 1, "r_name": "WEST"},
            ],
        }
