"""Column expressions composed of Spark built-in functions, with no Python UDFs."""

from collections.abc import Callable, Mapping
from functools import reduce
from operator import and_
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, col, transform, when

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Coerce a column or column name to a `Column`, as Spark's built-in functions do."""
    return col(column) if isinstance(column, str) else column


def all_not_null(*columns: str) -> Column:
    """Check that all `columns` are non-null. Unlike `dropna`, this supports predicate pushdown."""
    return reduce(and_, (col(name).isNotNull() for name in columns))


def first_matching_condition(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null if none is true."""
    return coalesce(*(when(condition, name) for name, condition in conditions.items()))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once however often `func` references it."""
    return transform(array(value), lambda x: func(x))[0]


def temp_column_name() -> str:
    """Generate a unique temporary column name that does not collide with the caller's columns."""
    return f"_{uuid4().hex}"
