"""Helpers for building safely escaped Spark SQL expressions.

Operators that generate one expression per column or category build them as SQL strings, so a hundred expressions
take one JVM call instead of several hundred.
"""

import math
import re
from collections.abc import Mapping, Sequence
from numbers import Integral

from pyspark.sql import Column
from pyspark.sql import functions as F

_PLAIN_TEXT = re.compile(r"[\w .,=&+-]*", re.ASCII)


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(value: str | Column) -> Column:
    """Resolve a column by its exact name. Unlike ``F.col``, this does not treat dots as nested field access."""
    return F.expr(quote(value)) if isinstance(value, str) else value


def literal(value: str | float | bool | None) -> str:
    """Format a Python value as a SQL literal.

    Strings with special characters are hex-encoded so that parser settings cannot change their meaning.
    """
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            f"'{value}'"
            if _PLAIN_TEXT.fullmatch(value)
            else f"CAST(X'{value.encode().hex()}' AS STRING)"
        )
    if isinstance(value, bool):
        return str(value).upper()
    if isinstance(value, Integral):
        return f"({value})"
    return (
        f"({float(value)!r}D)" if math.isfinite(value) else f"CAST('{value}' AS DOUBLE)"
    )


def number(name: str) -> str:
    """Build SQL that casts a column to double and replaces NaN with null, so that aggregates skip both."""
    return f"nanvl(CAST({quote(name)} AS DOUBLE), NULL)"


def stack(
    expressions: Mapping[str | int, str],
    name: str = "column_name",
    value: str = "value",
) -> str:
    """Build a ``stack`` call that unpivots the expressions into one (name, value) row each."""
    pairs = ", ".join(
        f"{literal(key)}, {expression}" for key, expression in expressions.items()
    )
    return f"stack({len(expressions)}, {pairs}) AS ({quote(name)}, {quote(value)})"


def total(terms: Sequence[str]) -> str:
    """Build SQL that sums the terms as a balanced tree to limit expression depth."""
    if len(terms) == 1:
        return terms[0]
    middle = len(terms) // 2
    return f"({total(terms[:middle])} + {total(terms[middle:])})"
