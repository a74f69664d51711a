"""SQL expression builders shared by the operators.

Operators build one expression per column, and tables may have hundreds of columns. Expressions
are built as SQL strings, which reach the JVM in a single call, whereas a tree of ``Column``
objects takes several calls per node.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from itertools import batched
from numbers import Integral

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

# Approximate SQL length, in characters, at which a generated method exceeds the JIT size limit.
_CODEGEN_SPLIT_THRESHOLD = 2000

# '$' is escaped as well, because Spark substitutes ${...} even inside string literals.
_STRING_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier.

    Spark substitutes ``${...}`` with a config value or environment variable, and identifiers can't
    escape it. Names may come from an uploaded file's header, so any containing ``${`` is rejected.
    """
    if "${" in name:
        raise ValueError(
            f"Rename the column {name!r}: Spark SQL would take it for a variable."
        )
    return "`" + name.replace("`", "``") + "`"


def literal(value: object) -> str:
    """Format a Python scalar as a SQL literal, preserving full float precision."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return f"'{value.translate(_STRING_ESCAPES)}'"
    if isinstance(value, bool):
        return str(value).lower()
    if isinstance(value, Integral):
        return f"({value})"
    number = float(value)
    return f"({number!r}D)" if math.isfinite(number) else f"double('{number}')"


def array_of(values: Iterable[object], element_type: str) -> str:
    """Build an array literal that keeps its element type even when empty."""
    return f"CAST(array({', '.join(map(literal, values))}) AS ARRAY<{element_type}>)"


def is_one_of(sql: str, values: Iterable[object]) -> str:
    """Build an IN predicate, or ``false`` if ``values`` is empty."""
    in_list = ", ".join(map(literal, values))
    return f"{sql} IN ({in_list})" if in_list else "false"


def finite_or_null(sql: str) -> str:
    """Cast an expression to double, replacing NaN and infinities with null."""
    return f"IF(abs(double({sql})) < double('inf'), double({sql}), NULL)"


def numeric_sql(column: str) -> str:
    """Cast a numeric column to double, replacing non-finite values with null."""
    return finite_or_null(quote_identifier(column))


def categorical_sql(column: str) -> str:
    """Cast a categorical column to string; booleans become 'true' and 'false'."""
    return f"string({quote_identifier(column)})"


def sum_of(terms: Iterable[str]) -> str:
    """Sum double expressions in parenthesized batches to limit expression tree depth."""
    return " + ".join(f"({' + '.join(batch)})" for batch in batched(terms, 16)) or "0D"


def split_for_codegen(expressions: Iterable[str]) -> list[str]:
    """Return equivalent expressions that, if long, Spark can split into small generated methods.

    Whole-stage codegen emits one method per projection, and the JVM won't JIT-compile a very large
    method, making it several times slower. One lambda opts the projection out of it.
    """
    exprs = list(expressions)
    if sum(map(len, exprs)) >= _CODEGEN_SPLIT_THRESHOLD:
        shortest = min(exprs, key=len)
        exprs[exprs.index(shortest)] = f"transform(array({shortest}), same -> same)[0]"
    return exprs


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide two expressions, returning 0 if the denominator is 0 or either operand is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def deterministic_uniform(salt: str, key: Sequence[str], seed: int) -> str:
    """Hash the salt, seed and key columns to a deterministic uniform value in [0, 1).

    Splits and samples based on it are stable across task retries and changes in row order or
    storage. Different salts give independent draws for the same seed, so sampling the rows left
    after a split is still unbiased.
    """
    hash_expr = (
        f"xxhash64({literal(salt)}, {seed}L, {', '.join(map(quote_identifier, key))})"
    )
    return f"(shiftrightunsigned({hash_expr}, 11) / {literal(2.0**53)})"


def stack(rows: Sequence[Sequence[str]], names: Sequence[str]) -> str:
    """Build a ``stack`` generator that expands each input row into the given expression rows."""
    stack_args = ", ".join(sql for row in rows for sql in row)
    return f"stack({len(rows)}, {stack_args}) AS ({', '.join(names)})"


def select(df: DataFrame, names: Iterable[str] = (), /, **columns: str) -> DataFrame:
    """Select the columns in ``names``, followed by the named SQL expressions."""
    projection = {name: quote_identifier(name) for name in names} | columns
    return df.selectExpr(
        *(f"{sql} AS {quote_identifier(name)}" for name, sql in projection.items())
    )


def aggregate(
    df: DataFrame, by: Sequence[str] = (), /, **aggregations: str
) -> DataFrame:
    """Group by the columns in ``by`` and compute the named SQL aggregates."""
    agg_exprs = (
        expr(f"{sql} AS {quote_identifier(name)}") for name, sql in aggregations.items()
    )
    return df.groupBy(*map(quote_identifier, by)).agg(*agg_exprs)


def with_sql_columns(df: DataFrame, /, **columns: str) -> DataFrame:
    """Add the named SQL expressions as columns, replacing existing ones in place."""
    if not columns:
        return df
    if columns.keys().isdisjoint(df.columns):
        return df.selectExpr(
            "*",
            *(f"{sql} AS {quote_identifier(name)}" for name, sql in columns.items()),
        )
    return select(df, df.columns, **columns)


def over(partition_cols: Sequence[str], order: str = "", frame: str = "") -> str:
    """Build the OVER clause of a window function."""
    partition_by = (
        f"PARTITION BY {', '.join(map(quote_identifier, partition_cols))}"
        if partition_cols
        else ""
    )
    order_by = f"ORDER BY {order}" if order else ""
    return f"OVER ({partition_by} {order_by} {frame})"
