"""Column expressions for byte counts, rates and ratios."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, try_divide, when

from edgemeter.functions.clock import BUCKET, DAY
from edgemeter.functions.columns import ColumnOrName, as_column


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0.

    Both operands are cast to double first, as ``decimal(38,0)`` division keeps only six decimals.
    """
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def bits_per_second(num_bytes: ColumnOrName, seconds: int = BUCKET) -> Column:
    """Return the mean bandwidth for ``num_bytes`` sent over ``seconds``."""
    return as_column(num_bytes).cast("double") * 8 / seconds


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def sum_where(condition: ColumnOrName, value: ColumnOrName) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    return F.sum(when(as_column(condition), as_column(value)).otherwise(0))


def sum_columns(*names: str) -> list[Column]:
    """Return a sum expression for each column, aliased to its original name."""
    return [expr(f"sum(`{name}`) AS `{name}`") for name in names]


def is_valid_duration(seconds: ColumnOrName) -> Column:
    """Check that a logged duration is between 1 ms and one day, which excludes 0 and NaN."""
    return as_column(seconds).between(0.001, DAY)


def valid_duration_or_null(seconds: ColumnOrName) -> Column:
    """Return the duration if it is valid, otherwise null."""
    return when(is_valid_duration(seconds), as_column(seconds))


def argmax_label(label_col: str, value_col: str) -> Column:
    """Return ``label_col`` at the group's maximum ``value_col``; break ties by smallest label."""
    return expr(
        f"min(named_struct('lack', -`{value_col}`, 'label', `{label_col}`)).label"
    )
