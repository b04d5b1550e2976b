"""Type conversion and null normalization for loosely typed exports."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnan, when

from lotloom.functions.text import blank_to_null
from lotloom.functions.times import parse_timestamp


def names_a_time(name: str) -> bool:
    return "time" in name.lower()


def names_a_date(name: str) -> bool:
    """Check whether a column name denotes a date. Date codes are excluded because they hold a year and week."""
    return "date" in name.lower() and "datecode" not in name.lower()


def parse_timestamp_columns(
    df: DataFrame, is_timestamp: Callable[[str], bool]
) -> DataFrame:
    """Parse the string columns whose name satisfies ``is_timestamp``. Invalid timestamps become null."""
    timestamp_columns = [
        name for name, dtype in df.dtypes if dtype == "string" and is_timestamp(name)
    ]
    return df.withColumns({name: parse_timestamp(name) for name in timestamp_columns})


def normalize_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace NaN and missing-value placeholder strings with null in ``columns``."""
    dtypes = dict(df.dtypes)
    string_exprs = {
        name: blank_to_null(name) for name in columns if dtypes[name] == "string"
    }
    float_exprs = {
        name: when(~isnan(name), col(name))
        for name in columns
        if dtypes[name] in ("float", "double")
    }
    return df.withColumns(string_exprs | float_exprs)
