"""Column expressions that use only built-in Spark functions, with no Python UDFs."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expensive ``select`` expression so that a downstream filter does not recompute it.

    Predicate pushdown inlines an aliased expression into the filter, but Spark cannot push a
    filter on a generator's output below that generator.
    """
    return F.explode(F.array(expr))


def bind_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` once however often ``func`` references it.

    Subexpression elimination does not apply inside the lambdas of higher-order functions, so an
    expensive expression referenced there would be recomputed for every array element.
    """
    return F.transform(F.array(expr), lambda x: func(x))[0]
