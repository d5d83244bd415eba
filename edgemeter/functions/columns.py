"""Helpers for working with Column expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expensive expression once per row, regardless of how many filters use it.

    Catalyst inlines a plain column expression into every downstream filter predicate. Exploding a
    single-element array acts as an optimization barrier that prevents this.
    """
    return explode(array(expr))
