"""Helpers for building columns."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr, from_json, lit


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key, for use in ``select`` or ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def array_of(names: Iterable[str], element_type: str) -> Column:
    """Combine the named columns into an array. Values that fail the cast become null."""
    elements = ", ".join(f"try_cast(`{name}` AS {element_type})" for name in names)
    return expr(f"CAST(array({elements}) AS array<{element_type}>)")


def nested_literal(value: object, data_type: str) -> Column:
    """Convert a nested Python value, such as a model's parameters, to a single literal.

    Iterating over one literal keeps the query plan small. One expression per parameter would
    generate a method too large for the JVM to JIT-compile.
    """
    return from_json(lit(json.dumps(value)), data_type)
