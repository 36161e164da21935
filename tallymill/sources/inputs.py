"""Read input tables and validate them against their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallymill.sources.files import Folder
from tallymill.sources.schemas import INPUT_SCHEMAS


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong type."""


def get_declared_schema(table_name: str, *columns: str) -> StructType:
    """Return the schema of an input table, restricted to `columns` if any are given."""
    schema = StructType.fromDDL(INPUT_SCHEMAS[table_name])
    return StructType([schema[column] for column in columns]) if columns else schema


def read_table(
    spark: SparkSession, input_dir: str, table_name: str, *columns: str
) -> DataFrame:
    """Read `columns` (default: all declared columns) from `<input_dir>/<table_name>.parquet`.

    Spark would fill a missing column with nulls and only detect a type mismatch mid-job. Both
    cases raise `SchemaError` here, before any data is read or written.
    """
    path = f"{input_dir}/{table_name}.parquet"
    if f"{table_name}.parquet" not in Folder(spark, input_dir):
        raise FileNotFoundError(f"the input table {path} does not exist")
    expected_schema = get_declared_schema(table_name, *columns)
    _validate_schema(path, spark.read.parquet(path).schema, expected_schema)
    return spark.read.schema(expected_schema).parquet(path)


def _validate_schema(
    path: str, actual_schema: StructType, expected_schema: StructType
) -> None:
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    errors = [
        f"{field.name} should be {field.dataType.simpleString()} "
        f"but is {actual_types.get(field.name, 'missing')}"
        for field in expected_schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise SchemaError(f"{path}: {'; '.join(errors)}")
