"""JDBC database access with atomic appends and parallel range-partitioned reads."""

import re
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from starload.operators.ordering import running_totals
from starload.scratch import materialise, unique_name

_APPEND_ATTEMPTS = 3
# Derby reports that it has dropped a database by raising an error with this SQL state.
_DERBY_DROPPED = "08006"
# Disable the log file in the working directory and use large pages. Table-level locks serialize
# writers, which is faster in Derby than letting them contend for the table's last page.
_DERBY_SETTINGS = {
    "derby.stream.error.method": "java.io.OutputStream.nullOutputStream",
    "derby.storage.pageSize": "32768",
    "derby.storage.rowLocking": "false",
    "derby.locks.waitTimeout": "3600",
}


@dataclass(frozen=True)
class Dialect:
    """Database-specific SQL for declaring and comparing string columns."""

    text_type: str = "VARCHAR"
    # If column lengths are measured in UTF-16 code units, one code point may need two.
    units_per_code_point: int = 1
    # Set when Spark binds null strings as a JDBC type that `text_type` columns reject.
    staging_text_type: str | None = None
    # Templates for a column and a literal as UTF-8 bytes, which sort by code point in any collation.
    bytes_of: str = "CAST({} AS VARBINARY(8000))"
    bytes_literal: str = "X'{}'"
    followed_by_dot: str = "({} || '.')"
    # DDL that creates the `utf8_bytes` function, if `bytes_of` requires it.
    bytes_function: str | None = None


DIALECTS = {
    "derby": Dialect(
        units_per_code_point=2,
        staging_text_type="CLOB",
        bytes_of="utf8_bytes({})",
        bytes_function="""
            CREATE FUNCTION utf8_bytes(content VARCHAR(8000)) RETURNS VARCHAR(32000) FOR BIT DATA
            LANGUAGE JAVA PARAMETER STYLE JAVA NO SQL DETERMINISTIC
            EXTERNAL NAME 'org.apache.commons.codec.binary.StringUtils.getBytesUtf8'
        """,
    ),
    "postgresql": Dialect(
        bytes_of="convert_to({}, 'UTF8')", bytes_literal="decode('{}', 'hex')"
    ),
    "sqlserver": Dialect(
        "NVARCHAR",
        units_per_code_point=2,
        bytes_of=(
            "CAST(CAST({} COLLATE Latin1_General_100_BIN2_UTF8 AS VARCHAR(8000)) "
            "AS VARBINARY(8000))"
        ),
        bytes_literal="0x{}",
        followed_by_dot="({} + '.')",
    ),
}


class ExtractResult(NamedTuple):
    """The extracted rows, the high watermark of the split column, and the row count."""

    rows: DataFrame
    high: str | None
    row_count: int


@dataclass(frozen=True)
class Database:
    """A JDBC database at `url`, with limits on read and write parallelism."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    readers: int = 8
    writers: int = 8

    @property
    def dialect(self) -> Dialect:
        """The dialect inferred from the JDBC URL, defaulting to standard SQL."""
        return DIALECTS.get(self.url.split(":")[1], Dialect())

    def execute(self, statement: str) -> None:
        """Execute a statement in its own transaction."""
        with closing(self.connect()) as connection:
            connection.createStatement().execute(statement)

    def count(self, table_expr: str) -> int:
        """Run `SELECT COUNT(*) FROM table_expr` in the database and return the result."""
        with closing(self.connect()) as connection:
            result = connection.createStatement().executeQuery(
                f"SELECT COUNT(*) FROM {table_expr}"
            )
            result.next()
            return result.getLong(1)

    def has_table(self, name: str) -> bool:
        """Check whether a table exists, allowing for case folding of unquoted identifiers."""
        with closing(self.connect()) as connection:
            get_tables = connection.getMetaData().getTables
            case_variants = {name, name.upper(), name.lower()}
            return any(
                get_tables(None, None, variant, None).next()
                for variant in case_variants
            )

    def provide_bytes_function(self) -> None:
        """Create the `utf8_bytes` function if it is missing and string comparisons require it."""
        if self.dialect.bytes_function:
            with closing(self.connect()) as connection:
                if (
                    not connection.getMetaData()
                    .getFunctions(None, None, "UTF8_BYTES")
                    .next()
                ):
                    connection.createStatement().execute(self.dialect.bytes_function)

    def query(self, sql: str) -> DataFrame:
        """Push a query down to the database and return the result as a DataFrame."""
        return self.spark.read.jdbc(
            self.url, f"({sql}) answer", properties=dict(self.properties)
        )

    def connect(self) -> JavaObject:
        """Open a new `java.sql.Connection`. The caller must close it."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        return java.sql.DriverManager.getConnection(self.url, properties)


@contextmanager
def embedded_database(spark: SparkSession, attributes: str = "") -> Iterator[Database]:
    """Yield a temporary in-memory database using Spark's bundled Derby.

    The database is not visible to other processes, so it only works in local mode.
    """
    if not re.fullmatch(r"local(\[.*])?", spark.sparkContext.master):
        raise ValueError(
            "Executors cannot reach an embedded database; give a JDBC address"
        )
    for key, value in _DERBY_SETTINGS.items():
        spark._jvm.java.lang.System.getProperties().putIfAbsent(key, value)
    url = f"jdbc:derby:memory:{unique_name('starload')}"
    Database(spark, f"{url};create=true;{attributes}").connect().close()
    try:
        yield Database(spark, url)
    finally:
        try:
            Database(spark, f"{url};drop=true").connect()
        except Py4JJavaError as error:
            if error.java_exception.getSQLState() != _DERBY_DROPPED:
                raise


@dataclass(frozen=True)
class DatabaseTable:
    """A table with nullable columns. `text_lengths` sets maximum string lengths in code points."""

    database: Database
    name: str
    schema: StructType
    text_lengths: Mapping[str, int]

    def create(self) -> None:
        """Create the table if it does not exist."""
        if not self.database.has_table(self.name):
            self._create(self.name, self._column_types())

    def distinct_values(self, column: str) -> DataFrame:
        """Return the distinct values of a column, computed in the database."""
        return self.database.query(f"SELECT DISTINCT {column} FROM {self.name}").toDF(
            column
        )

    def append(self, df: DataFrame) -> None:
        """Append all rows atomically and exactly once.

        Spark commits each task separately and retries a task if its executor is lost just after
        the commit, which can duplicate rows. The rows are therefore written to a staging table,
        validated by row count, and inserted into the target table in a single statement.
        """
        df = df.select(self.schema.names)
        expected_count = df.count()
        casts = ", ".join(
            f"CAST({name} AS {sql_type})"
            for name, sql_type in self._column_types().items()
        )
        for _ in range(_APPEND_ATTEMPTS):
            with self._staged(df) as staging:
                if self.database.count(staging) == expected_count:
                    self.database.execute(
                        f"INSERT INTO {self.name} SELECT {casts} FROM {staging}"
                    )
                    return
        raise RuntimeError(
            f"Could not stage exactly {expected_count} rows for {self.name}"
        )

    def read(self, split_by: str, above: str | None = None) -> DataFrame:
        """Read the table range-partitioned on `split_by`, optionally only values > `above`."""
        return self.extract(split_by, above).rows

    def extract(self, split_by: str, above: str | None) -> ExtractResult:
        """Like `read`, but also return the high watermark and row count without fetching the rows.

        Incremental reads are capped at the current maximum value. Strings are compared as bytes,
        in code point order. Even binary comparison may ignore trailing spaces, so the database
        query includes the lower bound and Spark applies the strict comparison.
        """
        self.database.provide_bytes_function()
        dialect = self.database.dialect

        def build_predicate(operator: str, value: str) -> str:
            literal = dialect.bytes_literal.format(value.encode().hex())
            return f"{dialect.bytes_of.format(split_by)} {operator} {literal}"

        remaining = "1 = 1" if above is None else build_predicate(">=", above)
        upper_bounds, row_count = self._range_ends(split_by, remaining, above)
        high_watermark = upper_bounds.pop() if upper_bounds else above
        if above is not None:
            remaining += f" AND {build_predicate('<=', high_watermark)}"
        predicates = []
        for bound in upper_bounds:
            predicates.append(f"{remaining} AND {build_predicate('<=', bound)}")
            remaining += f" AND ({build_predicate('>', bound)} OR {split_by} IS NULL)"
        options = {
            **self.database.properties,
            "pushDownPredicate": "false",
            "fetchsize": "10000",
        }
        df = self.database.spark.read.jdbc(
            self.database.url,
            self.name,
            predicates=[*predicates, remaining],
            properties=options,
        ).select([col(name).alias(name) for name in self.schema.names])
        if above is not None:
            df = df.filter(col(split_by) > above)
        return ExtractResult(df, high_watermark, row_count)

    def _range_ends(
        self, column: str, predicate: str, above: str | None
    ) -> tuple[list[str], int]:
        """Return upper bounds that balance matching rows across readers, and the row count."""
        dialect = self.database.dialect
        # Append a dot to distinguish values that differ only in trailing spaces.
        key_expr = dialect.bytes_of.format(dialect.followed_by_dot.format(column))
        subquery = f"SELECT {key_expr} AS closed FROM {self.name} WHERE {predicate}"
        counts_df = self.database.query(
            f"SELECT closed, COUNT(*) AS n FROM ({subquery}) v GROUP BY closed"
        ).selectExpr("CAST(left(closed, length(closed) - 1) AS STRING) AS value", "n")
        counts_df = materialise(
            counts_df if above is None else counts_df.filter(col("value") > above)
        )
        cumulative_df, totals = running_totals(
            counts_df, ["value"], {"so_far": col("n")}
        )
        bucket = expr(
            f"(so_far - n) * {self.database.readers} DIV {max(totals['so_far'], 1)}"
        )
        bounds = (
            cumulative_df.groupBy(bucket)
            .agg(F.max("value").alias("end"))
            .dropna()
            .collect()
        )
        return sorted(row.end for row in bounds), totals["so_far"]

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[str]:
        database = self.database
        staging = unique_name("staging")
        column_types = self._column_types()
        if database.dialect.staging_text_type:
            column_types |= dict.fromkeys(
                self.text_lengths, database.dialect.staging_text_type
            )
        self._create(staging, column_types)
        try:
            writer = df.write.options(numPartitions=database.writers, batchsize=5000)
            writer.jdbc(database.url, staging, "append", dict(database.properties))
            yield staging
        finally:
            database.execute(f"DROP TABLE {staging}")

    def _column_types(self) -> dict[str, str]:
        dialect = self.database.dialect
        return {
            column.name: column.dataType.simpleString().upper()
            for column in self.schema
        } | {
            name: f"{dialect.text_type}({length * dialect.units_per_code_point})"
            for name, length in self.text_lengths.items()
        }

    def _create(self, name: str, column_types: Mapping[str, str]) -> None:
        columns_ddl = ", ".join(
            f"{column} {sql_type}" for column, sql_type in column_types.items()
        )
        self.database.execute(f"CREATE TABLE {name} ({columns_ddl})")
