"""Helpers for building Spark SQL expression strings.

Jobs often derive dozens of columns at once. A SQL string needs one JVM call per column, whereas
a ``Column`` tree needs several calls per node, so wide projections are written as SQL.
"""

import math
from collections.abc import Iterable, Mapping, Sequence

_DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"
_TRIM_PATTERN = r"\A\p{IsWhite_Space}++|(?<!\p{IsWhite_Space})\p{IsWhite_Space}++\z"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | float | bool | None) -> str:
    """Format a Python value as a SQL literal; floats become doubles rather than decimals."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        return f"'{escaped}'"
    if isinstance(value, float):
        return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"
    return str(value)


def array_of(values: Iterable[str | float]) -> str:
    """Build a SQL array of literals."""
    return f"array({', '.join(map(literal, values))})"


def struct_of(fields: Mapping[str, str]) -> str:
    """Build a SQL struct from named expressions."""
    pairs = ", ".join(f"{literal(name)}, {expr}" for name, expr in fields.items())
    return f"named_struct({pairs})"


def to_select_exprs(expressions: Mapping[str, str]) -> list[str]:
    """Convert named expressions to aliased ``selectExpr`` arguments."""
    return [f"{expr} AS {quoted(name)}" for name, expr in expressions.items()]


def case_when(cases: Sequence[tuple[str, str]], otherwise: str | None = None) -> str:
    """Build a CASE expression that returns the label of the first matching ``(condition, label)`` pair."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(label)}" for condition, label in cases
    )
    return f"CASE {branches} ELSE {literal(otherwise)} END"


def bucketize(value: str, edges: Sequence[float], labels: Sequence[str]) -> str:
    """Build SQL for a value's bucket label. Buckets are right-closed; the first and last are unbounded."""
    conditions = [f"{value} <= {literal(edge)}" for edge in edges] + [
        f"{value} IS NOT NULL"
    ]
    return case_when(list(zip(conditions, labels, strict=True)))


def is_in(value: str, choices: Sequence[str]) -> str:
    """Build an IN predicate that is false for null values."""
    if not choices:
        return "false"
    return f"coalesce({value} IN ({', '.join(map(literal, choices))}), false)"


def any_of(conditions: Iterable[str]) -> str:
    """Combine conditions with OR; false if there are none."""
    return f"({' OR '.join(conditions) or 'false'})"


def all_not_null(*values: str) -> str:
    """Build a predicate requiring all values to be non-null. Unlike ``dropna``, it is pushed down to Parquet."""
    return " AND ".join(f"({value}) IS NOT NULL" for value in values)


def flag(condition: str) -> str:
    """Build SQL that returns 1 if the condition is true and 0 if it is false or null."""
    return f"if({condition}, 1, 0)"


def count_true(conditions: Iterable[str]) -> str:
    """Build SQL that counts the true conditions in each row."""
    return f"({' + '.join(map(flag, conditions)) or '0'})"


def clip_lower(value: str, lower_bound: float) -> str:
    """Build SQL that clips a value to a lower bound. Unlike ``greatest``, it preserves nulls."""
    return f"if({value} < {literal(lower_bound)}, {literal(lower_bound)}, {value})"


def sum_non_null(values: Sequence[str]) -> str:
    """Build SQL for the row-wise sum of non-null values; null if all are null."""
    total = " + ".join(f"coalesce({value}, 0D)" for value in values)
    return f"if(coalesce({', '.join(values)}) IS NULL, NULL, {total})"


def finite_or_null(value: str) -> str:
    """Build SQL that replaces NaN and infinite doubles with null."""
    return f"if(abs({value}) < double('inf'), {value}, NULL)"


def parse_number(text: str) -> str:
    """Build SQL to parse decimal text as a finite double, else null. A plain cast also accepts '1d' or '0x1p3'."""
    number = finite_or_null(f"try_cast({text} AS double)")
    return f"if({text} RLIKE {literal(_DECIMAL_PATTERN)}, {number}, NULL)"


def strip(text: str) -> str:
    """Build SQL that strips leading and trailing Unicode whitespace; ``trim`` does not remove tabs."""
    return f"regexp_replace({text}, {literal(_TRIM_PATTERN)}, '')"


def capitalize(text: str) -> str:
    """Build SQL that uppercases the first character and lowercases the rest."""
    return f"concat(upper(left({text}, 1)), lower(substr({text}, 2)))"


def round_to_cents(value: str) -> str:
    """Build SQL that rounds a double's exact binary value to two decimals, with ties away from zero.

    ``round`` uses the shortest decimal representation, so it rounds 2.675 (stored as 2.67499...)
    to 2.68. This expression compares 200 times the value with the rounding midpoint, splitting
    the multiplier into powers of two (128 + 64 + 8) so that each product is exact.
    """
    abs_value = f"abs({value})"
    cents = f"({abs_value} * 100 - {abs_value} * 100 % 1)"
    rounds_up = flag(
        f"{abs_value} * 128 - (2 * {cents} + 1) + {abs_value} * 64 + {abs_value} * 8 >= 0"
    )
    return f"signum({value}) * ({cents} + {rounds_up}) / 100"
