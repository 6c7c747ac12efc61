"""Sales data model: schemas, column length limits, CSV headers and the four dimensions."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from starload.operators.dimensions import Dimension

SALE_SCHEMA = StructType(
    [
        StructField("branch_id", StringType()),
        StructField("dealer_id", StringType()),
        StructField("model_id", StringType()),
        StructField("revenue", LongType()),
        StructField("units_sold", IntegerType()),
        StructField("date_id", StringType()),
        StructField("sale_day", IntegerType()),
        StructField("sale_month", IntegerType()),
        StructField("sale_year", IntegerType()),
        StructField("branch_name", StringType()),
        StructField("dealer_name", StringType()),
    ]
)
LANDING_SCHEMA = StructType([*SALE_SCHEMA, StructField("delivery_no", IntegerType())])

SALE_COLUMNS = tuple(SALE_SCHEMA.names)

# Sales have no primary key; these four columns are the closest thing to a natural key.
SALE_ID_COLUMNS = ("branch_id", "dealer_id", "model_id", "date_id")
SALE_NAME_COLUMNS = ("branch_name", "dealer_name")

# Maximum lengths of the landing table's string columns, in code points.
MAX_ID_LENGTH = 200
MAX_NAME_LENGTH = 2000
MAX_TEXT_LENGTHS = dict.fromkeys(SALE_ID_COLUMNS, MAX_ID_LENGTH) | dict.fromkeys(
    SALE_NAME_COLUMNS, MAX_NAME_LENGTH
)

# Maps each sale column to its header in the source CSV files.
CSV_HEADERS = {
    "branch_id": "Branch_ID",
    "dealer_id": "Dealer_ID",
    "model_id": "Model_ID",
    "revenue": "Revenue",
    "units_sold": "Units_Sold",
    "date_id": "Date_ID",
    "sale_day": "Day",
    "sale_month": "Month",
    "sale_year": "Year",
    "branch_name": "BranchName",
    "dealer_name": "DealerName",
}
PRODUCT_HEADER = "Product_Name"

# `date_id` is a booking token that increases over time. The initial watermark sorts before every
# real token, and MAX_DATE_TOKEN is the largest possible one.
INITIAL_WATERMARK = "DT00000"
MAX_DATE_TOKEN = "DT99999"

BRANCH = Dimension(
    "branch", "branch_id", "dim_branch_key", ("branch_name",), recency="date_id"
)
DEALER = Dimension(
    "dealer", "dealer_id", "dim_dealer_key", ("dealer_name",), recency="date_id"
)
MODEL = Dimension("model", "model_id", "dim_model_key", ("model_category",))
DATE = Dimension("date", "date_id", "dim_date_key")
DIMENSIONS = (BRANCH, DEALER, MODEL, DATE)

FACT_MEASURES = ("revenue", "units_sold", "rev_per_unit")
FACT_KEYS = ("dim_branch_key", "dim_model_key", "dim_dealer_key", "dim_date_key")
FACT_COLUMNS = FACT_MEASURES + FACT_KEYS
FACT_SCHEMA = StructType(
    [
        SALE_SCHEMA["revenue"],
        SALE_SCHEMA["units_sold"],
        StructField("rev_per_unit", DoubleType()),
        *(StructField(key, LongType()) for key in FACT_KEYS),
    ]
)
