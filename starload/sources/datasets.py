"""Access to the warehouse's input data and persisted state, one `NAME.parquet` per table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starload.model import (
    BRANCH,
    DATE,
    DEALER,
    DIMENSIONS,
    FACT_SCHEMA,
    LANDING_SCHEMA,
    MODEL,
    SALE_SCHEMA,
)
from starload.operators.dimensions import Dimension

SCHEMAS = {
    "csv_lines": "file_id bigint, delivery_no int, line_no bigint, line_text string",
    "landing": LANDING_SCHEMA,
    "stored_mark": "last_load string",
    "stored_bronze": SALE_SCHEMA,
    "stored_branches": "branch_id string, branch_name string, dim_branch_key bigint",
    "stored_dealers": "dealer_id string, dealer_name string, dim_dealer_key bigint",
    "stored_models": "model_id string, model_category string, dim_model_key bigint",
    "stored_dates": "date_id string, dim_date_key bigint",
    "stored_facts": FACT_SCHEMA,
}
DIMENSION_TABLES = {
    BRANCH: "stored_branches",
    DEALER: "stored_dealers",
    MODEL: "stored_models",
    DATE: "stored_dates",
}


@dataclass(frozen=True)
class DataFolder:
    """Reader for the tables in `location`. Uses explicit schemas to avoid schema inference."""

    spark: SparkSession
    location: str

    def table(self, name: str) -> DataFrame:
        """Read a table listed in `SCHEMAS`."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.location}/{name}.parquet"
        )

    def landing(self) -> DataFrame:
        """Read the landing table, including each sale's `delivery_no`."""
        return self.table("landing")

    def sales(self) -> DataFrame:
        """Read only the eleven sale columns of the landing table."""
        return self.landing().drop("delivery_no")

    def facts(self) -> DataFrame:
        """Read the stored fact table."""
        return self.table("stored_facts")

    def dimension(self, dimension: Dimension) -> DataFrame:
        """Read a stored dimension table."""
        return self.table(DIMENSION_TABLES[dimension])

    def dimensions(self, *dimensions: Dimension) -> dict[Dimension, DataFrame]:
        """Read the given dimension tables, or all four if none are specified."""
        return {
            dimension: self.dimension(dimension)
            for dimension in dimensions or DIMENSIONS
        }
