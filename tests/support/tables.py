"""Factories for small input tables. All rows built with these helpers are synthetic test data."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow
import pyarrow.parquet
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymill.sources.schemas import INPUT_SCHEMAS

VISITS = 1
ORDERS = 2
FAULTS = 3
HEAT = 4
METER = 5

_id_counter = count(1)


def at(text):
    """Parse 'MM-DD' or 'MM-DD HH:MM[:SS]' as a timestamp in 2024."""
    return datetime.fromisoformat(f"2024-{text}") if isinstance(text, str) else text


def on(text):
    """Parse 'MM-DD' as a date in 2024."""
    return date.fromisoformat(f"2024-{text}")


def to_decimal(value):
    return None if value is None else Decimal(str(value))


def make_metric(metric_id, code, kind, **overrides):
    return {
        "metric_id": metric_id,
        "metric_code": code,
        "metric_kind": kind,
        **overrides,
    }


METRIC_CATALOGUE = [
    make_metric(
        VISITS, "visits", "flow", min_value=Decimal(0), max_value=Decimal(1000)
    ),
    make_metric(ORDERS, "orders", "flow", higher_is_better=True, per_metric_id=VISITS),
    make_metric(FAULTS, "faults", "flow", higher_is_better=False),
    make_metric(HEAT, "heat", "gauge", max_value=Decimal(100)),
    make_metric(METER, "meter", "counter"),
]


def reading(site_id, metric_id, observed, value, received=None, **overrides):
    """Build a reading row. `received` defaults to one minute after `observed`."""
    return {
        "reading_id": next(_id_counter),
        "site_id": site_id,
        "metric_id": metric_id,
        "observed_at": at(observed),
        "received_at": at(received) or at(observed) + timedelta(minutes=1),
        "metric_value": to_decimal(value),
        **overrides,
    }


def usage_event(user_id, name, occurred, received=None, **overrides):
    return {
        "event_id": next(_id_counter),
        "user_id": user_id,
        "event_name": name,
        "occurred_at": at(occurred),
        "received_at": at(received or occurred),
        **overrides,
    }


def site_change(site_id, op, changed, territory=None, tier=None, received=None):
    return {
        "change_id": next(_id_counter),
        "site_id": site_id,
        "op": op,
        "changed_at": at(changed),
        "received_at": at(received or changed),
        "territory": territory,
        "tier": tier,
    }


def target(site_id, metric_id, month, value, weight=None, set_at=None):
    return {
        "target_id": next(_id_counter),
        "site_id": site_id,
        "metric_id": metric_id,
        "target_month": month and on(month),
        "target_value": to_decimal(value),
        "weight": weight,
        "set_at": at(set_at),
    }


def make_term(metric_id, input_metric_id, factor):
    return {
        "term_id": next(_id_counter),
        "metric_id": metric_id,
        "input_metric_id": input_metric_id,
        "factor": to_decimal(factor),
    }


def make_rule(rule_id, metric_id, comparator, threshold, **overrides):
    return {
        "rule_id": rule_id,
        "metric_id": metric_id,
        "comparator": comparator,
        "threshold": to_decimal(threshold),
        **overrides,
    }


def message(message_id, payload_format, payload):
    return {
        "message_id": message_id,
        "received_at": at("01-01"),
        "payload_format": payload_format,
        "payload": payload,
    }


def write_tables(input_dir: Path, **tables) -> str:
    """Write each input table from a list of dicts. Only `metric_defs` has rows by default."""
    tables.setdefault("metric_defs", METRIC_CATALOGUE)
    input_dir.mkdir(exist_ok=True)
    for name, ddl in INPUT_SCHEMAS.items():
        table = pyarrow.Table.from_pylist(
            tables.pop(name, []), _ddl_to_arrow_schema(ddl)
        )
        pyarrow.parquet.write_table(table, input_dir / f"{name}.parquet")
    assert not tables, f"unknown tables: {list(tables)}"
    return str(input_dir)


def create_df(spark, rows, ddl):
    """Create a DataFrame from tuples, using Arrow to avoid starting Python workers."""
    schema = _ddl_to_arrow_schema(ddl)
    table = pyarrow.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    return spark.createDataFrame(table, StructType.fromDDL(ddl))


def _ddl_to_arrow_schema(ddl):
    return to_arrow_schema(StructType.fromDDL(ddl))
