"""Decorator for defining column functions as Spark SQL expressions."""

from __future__ import annotations

from collections.abc import Callable
from functools import update_wrapper

from pyspark.sql import Column
from pyspark.sql.functions import expr


class Formula:
    """Wrap a function that builds a Spark SQL expression so that calling it returns a Column.

    Operands are column names, nested field references such as ``"ring[0].lat"``, or the SQL of
    other formulas. The ``st_`` SQL functions are built from the same expressions, so the DataFrame
    and SQL APIs share one implementation.
    """

    def __init__(self, sql_builder: Callable[..., str]):
        self._write = sql_builder
        update_wrapper(self, sql_builder)

    def __call__(self, *operands, **options) -> Column:
        return expr(self.sql(*operands, **options))

    def sql(self, *operands, **options) -> str:
        """Return the expression as a parenthesized SQL string."""
        if any(isinstance(operand, Column) for operand in operands):
            raise TypeError(
                f"{self._write.__name__} takes column names or SQL text, not Columns"
            )
        return f"({self._write(*operands, **options)})"
