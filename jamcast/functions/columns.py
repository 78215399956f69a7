"""Helpers for writing column expressions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnLike = Column | str


def as_column(value: ColumnLike) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once regardless of how often ``func`` references it.

    Spark does not eliminate common subexpressions inside the lambdas of array functions, so an
    expensive expression referenced there would otherwise be recomputed for every element.
    """
    return F.transform(F.array(value), func)[0]


def block_filter_pushdown(df: DataFrame, column: str) -> DataFrame:
    """Prevent filters on ``column`` from being pushed below this point, leaving the rows unchanged.

    Pushing a filter through a projection copies the projected expression into the filter, which
    doubles the cost of parsing. Filters on a generator's output cannot be pushed down.
    """
    return df.withColumn(column, F.explode(F.array(column)))


def fraction_where(condition: Column) -> Column:
    """Return an aggregate for the fraction of rows matching ``condition``, treating null as false."""
    return F.try_divide(F.count_if(condition), F.count("*"))


def correlation(left: str, right: str) -> Column:
    """Return an aggregate for the Pearson correlation of two non-null columns; null if either is constant.

    Constant columns are detected by min and max, because rounding can give them a tiny nonzero variance.
    """
    both_vary = (F.min(left) < F.max(left)) & (F.min(right) < F.max(right))
    corr = F.try_divide(
        F.covar_pop(left, right), F.sqrt(F.var_pop(left) * F.var_pop(right))
    )
    return F.when(both_vary, corr / F.greatest(F.abs(corr), F.lit(1.0)))
