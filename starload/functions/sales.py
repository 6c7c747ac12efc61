"""Derived column expressions for sales records."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    floor,
    lit,
    lpad,
    regexp_extract,
    regexp_like,
    substring,
    substring_index,
    try_divide,
    when,
)

TOKEN_PATTERN = r"\ADT[0-9]{5}\z"
# Partition value for date tokens that are null or do not match 'DT' followed by a number.
UNDATED_BLOCK = -1


def model_category(model_id: Column | str = "model_id") -> Column:
    """Return the model id prefix before the first hyphen, or the full id if there is no hyphen."""
    return substring_index(model_id, "-", 1)


def revenue_per_unit(
    revenue: Column | str = "revenue", units: Column | str = "units_sold"
) -> Column:
    """Return unrounded revenue per unit, or null if either input is null or `units` is zero."""
    return try_divide(revenue, units)


def is_priced() -> Column:
    """Check that revenue and units are both positive, which excludes returns and giveaways."""
    return expr("revenue > 0 AND units_sold > 0")


def sale_date() -> Column:
    """Return the sale date, or null if it is not a valid date in the years 1 to 9999."""
    return expr("""
        CASE WHEN sale_year BETWEEN 1 AND 9999 AND sale_month BETWEEN 1 AND 12 THEN
            CASE WHEN sale_day BETWEEN 1 AND day(last_day(make_date(sale_year, sale_month, 1)))
                 THEN make_date(sale_year, sale_month, sale_day)
            END
        END
        """)


def month_number() -> Column:
    """Return months since January of year 0, for month arithmetic across year boundaries."""
    return expr("CAST(sale_year AS BIGINT) * 12 + sale_month - 1")


def parse_token_number(date_id: Column | str = "date_id") -> Column:
    """Extract the number from a date token ('DT' and five digits), or return null if malformed."""
    is_well_formed = regexp_like(date_id, lit(TOKEN_PATTERN))
    return when(is_well_formed, substring(date_id, 3, 5).cast("int"))


def format_token(number: Column | str) -> Column:
    """Format a number as a date token: 'DT' and five zero-padded digits."""
    return concat(lit("DT"), lpad(number, 5, "0"))


def date_block(tokens_per_block: int, date_id: Column | str = "date_id") -> Column:
    """Bucket consecutive date tokens into fixed-size blocks for time-based partitioning."""
    number = regexp_extract(date_id, r"\ADT([0-9]+)\z", 1).try_cast("int")
    return coalesce(floor(number / tokens_per_block).cast("int"), lit(UNDATED_BLOCK))
