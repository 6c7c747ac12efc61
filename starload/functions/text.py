"""Text cleaning and normalisation."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    substring_index,
    translate,
    trim,
    xxhash64,
)


def empty_to_null(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def trim_to_null(text: Column | str) -> Column:
    """Trim leading and trailing spaces (U+0020 only), returning null if the result is empty."""
    return empty_to_null(trim(text))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only, to avoid loading the Unicode case tables."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalise_name(name: Column | str) -> Column:
    """Lowercase and trim a name and collapse repeated spaces, returning null if it is blank."""
    return trim_to_null(regexp_replace(lower(name), " {2,}", " "))


def partition_folder_name(value: Column | str) -> Column:
    """Build a short partition folder name from a readable prefix and a hash of the exact value.

    Raw values are unsafe: Spark writes nulls and empty strings to the same folder, some file
    systems are case-insensitive, and all limit name length.
    """
    prefix = regexp_extract(value, "[A-Za-z0-9]{1,24}", 0)
    return concat_ws("_", prefix, F.hex(xxhash64(value)))


def extract_partition_value(path: Column | str, key: str) -> Column:
    """Extract the partition value from the innermost `key=value` folder in a path."""
    return substring_index(substring_index(path, f"/{key}=", -1), "/", 1)
