"""Rating and count metrics. The service reports unrated titles as 0, so averages exclude zeros."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from launchboard.functions import ColumnOrName, as_column


def nan_as_null(value: ColumnOrName) -> Column:
    """Replace NaN with null, since Spark sorts NaN above every number."""
    return F.nanvl(value, F.lit(None))


def positive_or_null(value: ColumnOrName) -> Column:
    """Return the value if it is positive, otherwise null."""
    return F.when(nan_as_null(value) > 0, as_column(value))


def positive_count(value: ColumnOrName) -> Column:
    """Count the positive values in a group."""
    return F.count(positive_or_null(value))


def positive_mean(value: ColumnOrName) -> Column:
    """Average the positive values in a group; null if there are none.

    Values are summed as decimals so that partition order cannot affect downstream rounding.
    """
    return F.avg(positive_or_null(value).try_cast("decimal(28, 18)")).cast("double")


def rating_partial_aggregates() -> list[Column]:
    """Return the partial aggregates ``rated`` and ``rating_sum``, both additive across groups."""
    return [
        positive_count("rating").alias("rated"),
        F.sum(positive_or_null("rating")).alias("rating_sum"),
    ]


def pooled_rating() -> Column:
    """Compute the mean rating across groups from their :func:`rating_partial_aggregates`."""
    return F.try_divide(F.sum("rating_sum"), F.sum("rated"))


def log1p_count(count: ColumnOrName) -> Column:
    """Return ``ln(1 + count)``, treating a null or negative count as 0."""
    return F.log1p(F.greatest(count, F.lit(0)))
