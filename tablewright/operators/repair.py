"""Detection and conversion of numbers and dates stored as text.

A single scan counts the values matching each pattern across all text columns. Rules are then
evaluated in order to choose at most one conversion per column, and ``TextConverter`` applies the
same conversions to new data.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from tablewright.functions import parsing
from tablewright.functions.expressions import (
    aggregate,
    split_for_codegen,
    with_sql_columns,
    literal,
    quote_identifier,
    safe_divide,
    stack,
)
from tablewright.functions.fitted import FittedStage
from tablewright.functions.parsing import DATE_FORMATS, NUMBER, contains, matches
from tablewright.functions.schema import NUMERIC, TEXT, data_columns
from tablewright.operators.cells import COLUMN_KEY, cells
from tablewright.operators.profile import add_placeholder_cells

CONVERTIBLE_DATE_SHARE = 0.8
CERTAIN_DATE_SHARE = 0.95

DATE_TIME = "date-time"

NUMBER_PARSERS = {
    "tenure": parsing.parse_tenure,
    "quantity": parsing.parse_quantity,
    "percent": parsing.parse_percentage_points,
    "duration": parsing.parse_first_number,
    "number": parsing.parse_number,
}
DATE_PARSERS = {
    name: partial(parsing.parse_date, date_format=name) for name in DATE_FORMATS
}
DATE_PARSERS[DATE_TIME] = parsing.parse_timestamp


def _count_where_sql(condition: str) -> str:
    return f"sum(IF({condition}, n, 0))"


_N_NON_NULL = _count_where_sql("text IS NOT NULL")
_IS_PLAIN_NUMBER = matches("trim(text)", NUMBER)
_ENDS_IN_PERCENT = "endswith(text, '%')"
_CONTAINS_YEAR = "contains(text, 'year')"
_IS_OPEN_ENDED = contains("text", r"[<>]|[0-9] *+\+ *+[a-zA-Z]")


def _row_share_sql(condition: str) -> str:
    return safe_divide(_count_where_sql(condition), "sum(n)")


def _non_null_share_sql(condition: str) -> str:
    return safe_divide(_count_where_sql(condition), _N_NON_NULL)


def _date_match_shares(formats: Sequence[str]) -> dict[str, str]:
    return {
        name: _non_null_share_sql(f"{DATE_PARSERS[name]('text')} IS NOT NULL")
        for name in formats
    }


@dataclass(frozen=True)
class ConversionRule:
    """Selects the named parser when an aggregate condition on a column's ``(text, n)`` is true."""

    conversion: str
    condition: str


def date_rules(
    min_share: float, formats: Sequence[str] = DATE_FORMATS
) -> tuple[ConversionRule, ...]:
    """Build rules that select the best-matching date format if its share exceeds ``min_share``."""
    shares = _date_match_shares(formats)
    max_share = f"greatest(0, {', '.join(shares.values())})"
    return tuple(
        ConversionRule(name, f"{share} > {min_share} AND {share} = {max_share}")
        for name, share in shares.items()
    )


DATE_RULES = date_rules(CONVERTIBLE_DATE_SHARE)
(DATE_TIME_RULE,) = date_rules(CONVERTIBLE_DATE_SHARE, [DATE_TIME])
TENURE_RULE = ConversionRule(
    "tenure",
    f"{_row_share_sql(_CONTAINS_YEAR)} > 0.5 OR {_non_null_share_sql(_IS_OPEN_ENDED)} > 0.5",
)
ALL_NUMBERS_RULE = ConversionRule(
    "number", f"bool_and({matches('trim(text)', parsing.CSV_NUMBER)})"
)
QUANTITY_RULE = ConversionRule(
    "quantity",
    f"{_N_NON_NULL} > 0 AND bool_and(text IS NULL OR ({contains('text', '^ *+[-+.0-9$€]')}"
    f" AND {parsing.parse_quantity('text')} IS NOT NULL))",
)

# Diagnosis converts a column when every value parses. Only date and tenure conversions may be lossy.
DIAGNOSIS_RULES = (*DATE_RULES, DATE_TIME_RULE, TENURE_RULE, QUANTITY_RULE)

# Preprocessing converts only plain numbers and excludes columns that are almost certainly dates.
PREPROCESSING_RULES = (
    ConversionRule("number", f"{_count_where_sql(_IS_PLAIN_NUMBER)} = {_N_NON_NULL}"),
    *date_rules(CERTAIN_DATE_SHARE, DATE_FORMATS[:-1]),
)

# Inspection converts a column if any value has a unit; values that fail to parse become null.
INSPECTION_RULES = (
    ConversionRule("percent", f"bool_or({_ENDS_IN_PERCENT})"),
    ConversionRule(
        "duration", f"bool_or({contains('text', '[0-9] *+(?i:month|day|year)')})"
    ),
    ConversionRule(
        "number", f"{_row_share_sql(matches('trim(text)', parsing.SCIENTIFIC))} > 0.9"
    ),
)


class TextConverter(FittedStage):
    """Replaces text columns with parsed values, given a mapping of column names to conversions."""

    @property
    def conversions(self) -> Mapping[str, str]:
        return self._values

    @property
    def date_columns(self) -> list[str]:
        return [
            name
            for name, conversion in self.conversions.items()
            if conversion in DATE_PARSERS
        ]

    def numbers_only(self) -> TextConverter:
        """Return a converter with only the numeric conversions, leaving dates as text."""
        return TextConverter(
            {
                c: conversion
                for c, conversion in self.conversions.items()
                if conversion in NUMBER_PARSERS
            }
        )

    def only(self, columns: Collection[str]) -> TextConverter:
        """Return a converter restricted to ``columns``."""
        return TextConverter(
            {
                c: conversion
                for c, conversion in self.conversions.items()
                if c in columns
            }
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        parsers = NUMBER_PARSERS | DATE_PARSERS
        columns = [
            name for name in data_columns(dataset, TEXT) if name in self.conversions
        ]
        expressions = split_for_codegen(
            parsers[self.conversions[name]](quote_identifier(name)) for name in columns
        )
        return with_sql_columns(dataset, **dict(zip(columns, expressions)))


def choose_conversions(
    cells_df: DataFrame,
    rules: Sequence[ConversionRule],
    group_cols: Sequence[str] = COLUMN_KEY,
) -> DataFrame:
    """Return the ``conversion`` of the first rule that matches each column's weighted cells."""
    when_clauses = " ".join(
        f"WHEN {rule.condition} THEN {literal(rule.conversion)}" for rule in rules
    )
    return aggregate(cells_df, group_cols, conversion=f"CASE {when_clauses} END")


def fit_text_converter_from_cells(
    cells_df: DataFrame, rules: Sequence[ConversionRule]
) -> TextConverter:
    """Fit a ``TextConverter`` on the weighted cells of a table's text columns."""
    conversions = choose_conversions(cells_df, rules).collect() if rules else []
    return TextConverter(
        {name: conversion for name, conversion in sorted(conversions) if conversion}
    )


def fit_text_converter(
    df: DataFrame,
    rules: Sequence[ConversionRule] = DIAGNOSIS_RULES,
    exclude: Collection[str] = (),
) -> TextConverter:
    """Choose a conversion for each text column of ``df`` in one scan."""
    cells_df = cells(df, data_columns(df, TEXT, exclude=exclude))
    return fit_text_converter_from_cells(with_sql_columns(cells_df, n="1L"), rules)


def detect_date_formats(df: DataFrame) -> DataFrame:
    """Return each text column's best-matching date format and the share of values that match it."""
    columns = data_columns(df, TEXT)
    shares = _date_match_shares(DATE_FORMATS)
    cells_df = add_placeholder_cells(
        with_sql_columns(cells(df, columns), n="1L"), columns
    )
    shares_df = aggregate(cells_df, COLUMN_KEY, n_present=_N_NON_NULL, **shares)
    max_share_df = with_sql_columns(
        shares_df, share=f"greatest({', '.join(map(quote_identifier, shares))})"
    )
    when_clauses = " ".join(
        f"WHEN {quote_identifier(name)} THEN {literal(name)}" for name in shares
    )
    return max_share_df.selectExpr(
        "column_name",
        f"CASE share WHEN 0 THEN NULL {when_clauses} END AS best_format",
        "n_present",
        "share",
        f"share > {CONVERTIBLE_DATE_SHARE} AS convertible",
        f"share > {CERTAIN_DATE_SHARE} AS is_date",
    )


# Maps each text column issue to its SQL predicate and the share of rows above which it is reported.
_TEXT_ISSUES = {
    "symbols": (contains("text", "[,%$€]"), 0.1),
    "units": (contains("text", f"^ *+{NUMBER} *+[A-Za-z]"), 0.1),
    "numeric_text": (
        matches(
            "trim(replace(replace(text, ',', ''), '%', ''))", parsing.UNSIGNED_DECIMAL
        ),
        0.9,
    ),
    "percent": (_ENDS_IN_PERCENT, 0.5),
    "currency": ("contains(text, '$') OR contains(text, '€')", 0.5),
}


def detect_encoding_issues(df: DataFrame, exclude: Collection[str] = ()) -> DataFrame:
    """Return a ``(column_name, issue, share)`` row per suspected type, format or scale issue."""
    cells_df = cells(df, data_columns(df, TEXT, *NUMERIC, exclude=exclude))
    return detect_encoding_issues_in_cells(with_sql_columns(cells_df, n="1L"))


def detect_encoding_issues_in_cells(cells_df: DataFrame) -> DataFrame:
    """Run the ``detect_encoding_issues`` checks on weighted cells."""
    stats_df = aggregate(
        with_sql_columns(cells_df, text="IF(number IS NULL, text, NULL)"),
        COLUMN_KEY,
        **{
            issue: _row_share_sql(condition)
            for issue, (condition, _) in _TEXT_ISSUES.items()
        },
        numbers=_row_share_sql(_IS_PLAIN_NUMBER),
        texts=safe_divide(_N_NON_NULL, "sum(n)"),
        largest="max(number)",
        mean=f"try_divide(sum(number * n), {_count_where_sql('number IS NOT NULL')})",
    )
    checks = [
        *(
            (literal(name), name, f"{name} > {threshold}")
            for name, (_, threshold) in _TEXT_ISSUES.items()
        ),
        ("'mixed'", "numbers", "numbers > 0 AND numbers < texts"),
        ("'scale_0_100'", "NULL", "largest > 10 AND mean < 1"),
        ("'scale_0_1'", "NULL", "largest <= 1 AND mean < 0.1"),
    ]
    issues_df = stats_df.selectExpr(
        "column_name", stack(checks, ["issue", "share", "found"])
    )
    return issues_df.filter("found").drop("found")
