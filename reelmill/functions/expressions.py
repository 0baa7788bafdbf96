"""Helpers for building column expressions."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def build_aliased_columns(sql_by_alias: Mapping[str, str]) -> list[Column]:
    """Build columns from a mapping of aliases to SQL expressions."""
    return [F.expr(f"{sql} AS `{name}`") for name, sql in sql_by_alias.items()]


def evaluate_once(expression: Column) -> Column:
    """Wrap an expression in a generator so that it is evaluated once per row.

    Catalyst inlines a regular column's expression into every downstream filter, but does not inline generators.
    """
    return F.explode(F.array(expression))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating and copying ``value`` once no matter how often ``func`` references it."""
    return F.transform(F.array(value), func)[0]
