"""Format typed columns as strings for reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    TimestampNTZType,
    TimestampType,
)

from launchboard.functions import ColumnOrName, as_column
from launchboard.functions.measures import nan_as_null

MISSING_VALUE_TEXT = "n/a"


def format_two_decimals(value: ColumnOrName) -> Column:
    """Format a double with at most two decimal places.

    Rounds the exact binary value half to even, so 2.675 gives 2.67. ``round`` and ``bround``
    start from the shortest decimal representation and would give 2.68.
    """
    return F.call_function("format_number", value, F.lit("0.##"))


def format_value(value: ColumnOrName, data_type: DataType) -> Column:
    """Format a value of the given type for reports, using ``n/a`` for null and NaN."""
    return F.coalesce(format_value_or_null(value, data_type), F.lit(MISSING_VALUE_TEXT))


def format_value_or_null(value: ColumnOrName, data_type: DataType) -> Column:
    """Format a value like :func:`format_value`, but return null for null and NaN.

    Whole numbers get thousands separators, and midnight timestamps are formatted as dates.
    """
    value = as_column(value)
    if isinstance(data_type, BooleanType):
        return F.when(value, "True").when(~value, "False")
    if isinstance(data_type, IntegralType):
        return F.format_number(value, 0)
    if isinstance(data_type, FractionalType):
        # Adding zero normalizes -0.0 to 0.0.
        number = nan_as_null(value.cast("double")) + 0.0
        return F.when(number == F.rint(number), F.format_number(number, 0)).otherwise(
            format_two_decimals(number)
        )
    if isinstance(data_type, TimestampNTZType | TimestampType):
        return F.regexp_replace(value.cast("string"), r" 00:00:00$|\.\d+$", "")
    return value.cast("string")


def format_columns(df: DataFrame, *column_names: str) -> list[Column]:
    """Format the named columns of ``df`` for reports according to their data types."""
    schema = df.schema
    return [
        format_value(name, schema[name].dataType).alias(name) for name in column_names
    ]
