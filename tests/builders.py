"""Builders for small test inputs. All sales, names and files in the tests are synthetic."""

from collections.abc import Callable, Sequence
from contextlib import suppress
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, raise_error, spark_partition_id, when

from starload.model import CSV_HEADERS, LANDING_SCHEMA, PRODUCT_HEADER
from starload.operators.frames import create_local_df
from starload.scratch import materialise

HEADER = ",".join([*CSV_HEADERS.values(), PRODUCT_HEADER])

_DEFAULT_SALE = {
    "branch_id": "BR01",
    "dealer_id": "DLR01",
    "model_id": "Alp-M1",
    "revenue": 100,
    "units_sold": 1,
    "date_id": "DT00001",
    "sale_day": 1,
    "sale_month": 1,
    "sale_year": 2020,
    "branch_name": "North",
    "dealer_name": "Cole Cars",
    "delivery_no": 1,
}


def make_sale(**overrides: object) -> dict:
    """Build a landing row from valid defaults and the given column overrides."""
    return _DEFAULT_SALE | overrides


def make_landing_df(spark: SparkSession, *sales: dict) -> DataFrame:
    """Build a landing DataFrame from the given sales."""
    return create_local_df(
        spark, [tuple(row.values()) for row in sales], LANDING_SCHEMA
    )


def make_sales_df(spark: SparkSession, *sales: dict) -> DataFrame:
    """Build a DataFrame of the given sales without the `delivery_no` column."""
    return make_landing_df(spark, *sales).drop("delivery_no")


def random_text_sql(num_chars: int) -> str:
    """Return a SQL expression for incompressible synthetic text that is unique per `id`."""
    digests = (
        f"transform(sequence(1, {num_chars // 32}), part -> md5(concat(id, '/', part)))"
    )
    return f"concat_ws('', {digests})"


def generate_sales(spark: SparkSession, num_rows: int, **overrides: str) -> DataFrame:
    """Materialise a landing table of default sales, with overrides given as SQL over `id`."""
    columns = {name: lit(value) for name, value in _DEFAULT_SALE.items()}
    columns |= {name: expr(sql) for name, sql in overrides.items()}
    typed_columns = (
        columns[field.name].cast(field.dataType).alias(field.name)
        for field in LANDING_SCHEMA
    )
    return materialise(spark.range(num_rows, numPartitions=2).select(*typed_columns))


def write_csv(path: Path, lines: Sequence[str], line_end: str = "\r\n") -> None:
    """Write the lines as a CSV delivery file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + line_end for line in lines).encode())


def with_failing_column(df: DataFrame, column: str) -> DataFrame:
    """Make `column` raise an error when a task evaluates it."""
    error = when(spark_partition_id() >= 0, raise_error("staged failure"))
    return df.withColumn(column, error.otherwise(col(column)))


def file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time of every file under a directory."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def corrupt_parquet_pages(directory: Path) -> None:
    """Corrupt the data pages of all Parquet files under a directory, keeping footer statistics."""
    for path in directory.rglob("*.parquet"):
        content = path.read_bytes()
        footer_size = 8 + int.from_bytes(content[-8:-4], "little")
        path.write_bytes(
            content[:4].ljust(len(content) - footer_size, b"\xff")
            + content[-footer_size:]
        )
        path.with_name(f".{path.name}.crc").unlink()


def get_physical_plan(df: DataFrame) -> str:
    """Return the full formatted physical plan."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run a job in a local session and return the size of the shuffle files it leaves on disk."""
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [Path(directory.getPath()) for directory in disk_manager.localDirs()]

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for directory in local_dirs
            for path in directory.glob("*/shuffle_*.data")
        }

    files_before = list_shuffle_files()
    total_bytes = 0
    job()
    for path in list_shuffle_files() - files_before:
        with suppress(FileNotFoundError):
            total_bytes += path.stat().st_size
    return total_bytes
