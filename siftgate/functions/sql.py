"""Helpers for building Spark SQL expressions from identifiers and Python values, and converting them to columns."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quoted(name: str) -> str:
    """Quote and escape `name` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | float | date | None) -> str:
    """Format and escape `value` as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        # Escape ${...}, since Spark applies variable substitution even inside string literals.
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
            + "'"
        )
    if isinstance(value, float):
        return f"double('{value}')"
    if isinstance(value, datetime):
        return f"TIMESTAMP'{value.isoformat()}'"
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    return str(value)


def is_in(expression: str, values: Iterable) -> str:
    """Build an IN predicate, or `false` if `values` is empty."""
    literals = ", ".join(literal(value) for value in values)
    return f"({expression} IN ({literals}))" if literals else "false"


def any_of(conditions: Sequence[str]) -> str:
    """Combine `conditions` with OR. A balanced tree keeps the expression shallow even with thousands of conditions."""
    if len(conditions) <= 1:
        return f"({conditions[0]})" if conditions else "false"
    middle = len(conditions) // 2
    return f"({any_of(conditions[:middle])} OR {any_of(conditions[middle:])})"


def is_blank(text: str) -> str:
    """Check whether `text` is empty or only spaces. Evaluates to null for null input."""
    return f"(trim({text}) = '')"


def is_missing(text: str) -> str:
    """Check whether `text` is null, empty or only spaces. Never evaluates to null."""
    return f"({text} IS NULL OR {is_blank(text)})"


def floor_div(dividend: str, divisor: int) -> str:
    """Perform exact integer division, rounding toward negative infinity."""
    return f"(({dividend} - pmod({dividend}, {divisor})) div {divisor})"


def exact_product(left: str, right: str) -> str:
    """Multiply two counts as decimals to avoid 64-bit overflow. Use to compare ratios exactly by cross-multiplying."""
    return f"(cast({left} AS decimal(19, 0)) * cast({right} AS decimal(18, 0)))"


def let(name: str, value: str, body: str) -> str:
    """Evaluate `value` once and bind it to `name` within `body`. Use where an intermediate column cannot be added."""
    return f"transform(array({value}), {name} -> {body})[0]"


def array_of(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"


def struct_of(**fields: str) -> str:
    return f"named_struct({', '.join(f'{literal(name)}, {value}' for name, value in fields.items())})"


def aliased(**expressions: str) -> list[Column]:
    """Build aliased columns for `select`, `groupBy` or `agg`: `aliased(total="sum(x)")` gives `sum(x) AS total`."""
    return [
        expr(f"{expression} AS {quoted(name)}")
        for name, expression in expressions.items()
    ]


def explode_structs(structs: Iterable[str]) -> Column:
    """Explode each input row into one row per struct, with the struct fields as columns."""
    return expr(f"inline({array_of(structs)})")
