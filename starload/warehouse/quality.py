"""Data cleaning and validation rules for sales."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, expr, when

from starload.functions.sales import sale_date
from starload.functions.text import trim_to_null
from starload.model import SALE_ID_COLUMNS, MAX_TEXT_LENGTHS
from starload.operators.frames import with_computed_once


def clean_sales(sales: DataFrame) -> DataFrame:
    """Trim surrounding spaces from string columns and convert empty strings to null."""
    return sales.withColumns({name: trim_to_null(name) for name in MAX_TEXT_LENGTHS})


def is_too_long() -> Column:
    """Check whether any string column exceeds its declared length. Never evaluates to null."""
    # Check the byte length first, because counting code points requires scanning the string.
    checks = " OR ".join(
        f"(octet_length({name}) > {limit} AND length({name}) > {limit})"
        for name, limit in MAX_TEXT_LENGTHS.items()
    )
    return expr(f"coalesce({checks}, false)")


def validation_rules() -> dict[str, Column]:
    """Return each rule's non-null violation predicate for cleaned sales, in reporting order."""
    return {
        "missing_id": expr(" OR ".join(f"{name} IS NULL" for name in SALE_ID_COLUMNS)),
        "too_long": is_too_long(),
        "bad_units": expr("units_sold IS NULL OR units_sold < 1"),
        "bad_revenue": expr("revenue IS NULL OR revenue < 0"),
        "bad_date": sale_date().isNull(),
    }


def validate(sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean the sales and split them into valid and rejected rows.

    Rejected rows have a `reasons` column with the comma-separated names of all violated rules.
    """
    reasons = concat_ws(
        ",",
        *(when(is_violated, name) for name, is_violated in validation_rules().items()),
    )
    checked = with_computed_once(clean_sales(sales), "reasons", reasons)
    return checked.filter("reasons = ''").drop("reasons"), checked.filter(
        "reasons <> ''"
    )
