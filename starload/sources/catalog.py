"""Helpers for registering tables in the session catalog under schema-qualified names."""

import re
import time
from collections.abc import Iterable, Mapping

from pyspark.sql import SparkSession
from pyspark.sql.types import StructField, StructType

from starload.sources.files import FileSystem


def ensure_schema(spark: SparkSession, name: str, location: str) -> None:
    """Create a schema if it does not exist."""
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {_quote_identifier(name)} {_location_clause(spark, location)}"
    )


def set_table_location(
    spark: SparkSession, name: str, schema: StructType, path: str
) -> None:
    """Create or update an external Parquet table to point at `path`. Readers switch atomically."""
    table = _quote_identifier(name)
    location = _location_clause(spark, path)
    if not spark.catalog.tableExists(table):
        spark.sql(
            f"CREATE TABLE {table} ({_columns_ddl(schema)}) USING parquet {location}"
        )
        return
    existing_cols = spark.table(table).columns
    if new_fields := [field for field in schema if field.name not in existing_cols]:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({_columns_ddl(new_fields)})")
    spark.sql(f"ALTER TABLE {table} SET {location}")


def set_partition_locations(
    spark: SparkSession,
    name: str,
    schema: StructType,
    location: str,
    partition_col: str,
    partition_paths: Mapping[str, str],
) -> None:
    """Point `name` at exactly `partition_paths`, a map of partition value to fully qualified path.

    The catalog updates partition locations one at a time, so the paths are registered in a new
    external table and `name` is a view that switches to it atomically. The previous backing table
    is retained for in-flight queries. Older ones are dropped, which leaves their files intact.
    """
    old_tables = _list_backing_tables(spark, name)
    view = _quote_identifier(name)
    new_table = _quote_identifier(f"{name}__{time.time_ns()}")
    spark.sql(
        f"CREATE TABLE {new_table} ({_columns_ddl(schema)}) USING parquet PARTITIONED BY (`{partition_col}`) "
        f"{_location_clause(spark, location)}"
    )
    if partition_paths:
        clauses = (
            f"PARTITION (`{partition_col}` = {_quote_literal(value)}) LOCATION {_quote_literal(path)}"
            for value, path in partition_paths.items()
        )
        spark.sql(f"ALTER TABLE {new_table} ADD {' '.join(clauses)}")
    command = "ALTER" if spark.catalog.tableExists(view) else "CREATE"
    spark.sql(f"{command} VIEW {view} AS SELECT * FROM {new_table}")
    for table in old_tables[:-1]:
        spark.sql(f"DROP TABLE {_quote_identifier(table)}")


def _list_backing_tables(spark: SparkSession, name: str) -> list[str]:
    """List the backing tables registered for the view `name`, oldest first."""
    schema, _, view = name.rpartition(".")
    tables_df = spark.sql(
        f"SHOW TABLES IN {_quote_identifier(schema or spark.catalog.currentDatabase())}"
    )
    matches = (
        row
        for row in tables_df.collect()
        if re.fullmatch(rf"{view.lower()}__\d{{19}}", row[1])
    )
    return sorted(f"{row.namespace}.{row.tableName}" for row in matches)


def _columns_ddl(fields: Iterable[StructField]) -> str:
    return ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in fields
    )


def _location_clause(spark: SparkSession, path: str) -> str:
    # The catalog resolves relative paths against its own location, not the working directory.
    return f"LOCATION {_quote_literal(FileSystem(spark, path).qualified(path))}"


def _quote_identifier(name: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
