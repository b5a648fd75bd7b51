"""SQL-text builders for wide projections.

A wide table gets hundreds of derived columns. Handing Spark one
``selectExpr`` with their SQL text keeps plan construction to a single call;
the optimizer sees exactly the same expressions as with the Column API.
"""

from __future__ import annotations

# A plain decimal numeral once a decimal comma has become a point (bracketed dot avoids escapes).
NUMERIC_SQL_PATTERN = "^-?[0-9]+([.][0-9]+)?$"

NULL_DOUBLE = "CAST(NULL AS DOUBLE)"


def ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def parse_number_sql(expr: str, trim: bool = True) -> str:
    """Text to double: (trimmed,) ',' to '.', plain numerals only, anything else NULL."""
    t = f"replace(trim({expr}), ',', '.')" if trim else f"replace({expr}, ',', '.')"
    return f"CASE WHEN {t} RLIKE '{NUMERIC_SQL_PATTERN}' THEN CAST({t} AS DOUBLE) END"


def is_number_sql(expr: str, trim: bool = True) -> str:
    t = f"replace(trim({expr}), ',', '.')" if trim else f"replace({expr}, ',', '.')"
    return f"coalesce({t} RLIKE '{NUMERIC_SQL_PATTERN}', false)"


def sum0_sql(terms: list[str]) -> str:
    """Sum counting NULL terms as 0; no terms gives 0."""
    if not terms:
        return "0D"
    return "(" + " + ".join(f"coalesce({t}, 0D)" for t in terms) + ")"


def div_sql(n: str, d: str) -> str:
    """n / d, NULL when an input is NULL or the divisor is 0."""
    return f"try_divide({n}, {d})"


def rate_or_zero_sql(n: str, d: str, scale: float = 1.0) -> str:
    """n / d * scale when d > 0, else 0 (also when d is NULL)."""
    tail = f" * {scale!r}D" if scale != 1.0 else ""
    return f"CASE WHEN {d} > 0 THEN {n} / {d}{tail} ELSE 0D END"


class CodeColumns:
    """Census code -> SQL reference for one DataFrame schema, case-blind; absent codes read as NULL."""

    def __init__(self, columns: list[str]):
        self._lookup = {c.upper(): c for c in columns}
        self.used: set[str] = set()

    def __call__(self, code: str) -> str:
        self.used.add(code.upper())
        name = self._lookup.get(code.upper())
        return ident(name) if name is not None else NULL_DOUBLE

    def range(self, start: int, end: int, width: int = 5) -> list[str]:
        return [self(f"V{i:0{width}d}") for i in range(start, end + 1)]
