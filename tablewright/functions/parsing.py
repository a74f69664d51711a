"""Number and date parsers. Each takes a SQL string expression and returns SQL for the parsed value.

Unparseable input yields null rather than an error. The regexes use possessive quantifiers, so long
digit sequences match in linear time.
"""

from __future__ import annotations

from collections.abc import Mapping

from tablewright.functions.expressions import array_of, is_one_of, literal

NUMBER = r"[-+]?(?:[0-9]*+\.[0-9]++|[0-9]++)"
UNSIGNED_DECIMAL = r"(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
SCIENTIFIC = rf"[-+]?{UNSIGNED_DECIMAL}(?:[eE][-+]?[0-9]++)?"
INTEGER_PATTERN = r"[-+]?[0-9]{1,18}"
CSV_NUMBER = rf"{SCIENTIFIC}|[-+]?(?i:inf|infinity)"
BOOLEAN_PATTERN = r"(?i:true|false)"

# Strings that represent missing values in CSV files.
MISSING_MARKERS = ("", "NA", "N/A", "n/a", "NaN", "nan", "null", "NULL", "None")

MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)

# Sentinel values such as 9999-12-31 fall outside this range and are not treated as dates.
FIRST_YEAR, LAST_YEAR = 1678, 2261

# Maps each date format, in order of precedence, to its length, its regex and a SQL template that
# rewrites a matching string {t} as year-month-day.
_DATE_LAYOUTS = {
    "yyyy-MM-dd": (10, "[0-9]{4}-[0-9]{2}-[0-9]{2}", "{t}"),
    "MM/dd/yyyy": (
        10,
        "[0-9]{2}/[0-9]{2}/[0-9]{4}",
        "concat_ws('-', substr({t}, 7), substr({t}, 1, 2), substr({t}, 4, 2))",
    ),
    "Mon-yyyy": (
        8,
        "[A-Za-z]{3}-[0-9]{4}",
        "concat(substr({t}, 5), '-', array_position({months}, lower(substr({t}, 1, 3))), '-01')",
    ),
    "yyyy": (4, "[0-9]{4}", "concat({t}, '-01-01')"),
}
DATE_FORMATS = tuple(_DATE_LAYOUTS)

# Patterns for the optional time and UTC offset after an ISO 8601 date.
_TIME = r"(?:[01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9](?:\.[0-9]{1,6})?)?"
_OFFSET = "Z|[-+](?:(?:0[0-9]|1[0-3]):[0-5][0-9]|14:00)"


def contains(text: str, pattern: str) -> str:
    """Build a predicate that matches the pattern anywhere in the string."""
    return f"({text} RLIKE {literal(pattern)})"


def matches(text: str, pattern: str) -> str:
    """Build a full-match predicate for the pattern; a trailing newline is not ignored."""
    return contains(text, rf"^(?:{pattern})\z")


def nullify_missing_markers(text: str) -> str:
    """Replace missing-value markers with null."""
    return f"IF({is_one_of(text, MISSING_MARKERS)}, NULL, {text})"


def first_matching_format(text: str, patterns: Mapping[str, str]) -> str:
    """Aggregate to the name of the first pattern that matches all non-null values, or null."""
    cases = (
        f"WHEN bool_and({matches(text, patterns[name])}) THEN '{name}'"
        for name in patterns
    )
    return f"CASE {' '.join(cases)} END"


def parse_csv_fields(line: str) -> str:
    """Split a CSV line into unquoted fields, or return null if its quoting is malformed."""
    field_pattern = r'"(?:[^"]++|"")*+"|[^",]*+'
    quoted_fields = (
        f"regexp_extract_all(concat({line}, ','), {literal(f'({field_pattern}),')})"
    )
    unquoted = (
        """IF(startswith(f, '"'), replace(substr(f, 2, length(f) - 2), '""', '"'), f)"""
    )
    return (
        f"""CASE WHEN NOT contains({line}, '"') THEN split({line}, ',')"""
        f" WHEN {matches(line, f'(?:{field_pattern})(?:,(?:{field_pattern}))*+')}"
        f" THEN transform({quoted_fields}, f -> {unquoted}) END"
    )


def _extract_number(text: str, pattern: str) -> str:
    return (
        f"try_cast(nullif(regexp_extract({text}, {literal(pattern)}, 1), '') AS DOUBLE)"
    )


def parse_date(text: str, date_format: str) -> str:
    """Parse a valid date in exactly the given format. A missing month or day defaults to 1."""
    length, pattern, template = _DATE_LAYOUTS[date_format]
    trimmed = f"trim({text})"
    iso_date = template.format(t=trimmed, months=array_of(MONTHS, "STRING"))
    matches_format = (
        f"octet_length({trimmed}) = {length} AND {matches(trimmed, pattern)}"
    )
    year = f"{'left' if date_format.startswith('yyyy') else 'right'}({trimmed}, 4)"
    in_range = f"{year} BETWEEN '{FIRST_YEAR}' AND '{LAST_YEAR}'"
    return f"IF({matches_format}, IF({in_range}, try_cast({iso_date} AS DATE), NULL), NULL)"


def parse_timestamp(text: str) -> str:
    """Parse an ISO 8601 date with optional time and offset into a TIMESTAMP_NTZ in UTC.

    The offset defaults to UTC and the time to midnight, regardless of the session time zone.
    """
    trimmed = f"trim({text})"
    pattern = f"[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}(?:[ T]{_TIME}(?:{_OFFSET})?)?"
    in_range = f"left({trimmed}, 4) BETWEEN '{FIRST_YEAR}' AND '{LAST_YEAR}'"
    is_valid = f"{in_range} AND {matches(trimmed, pattern)}"
    local_ts = (
        f"try_cast(regexp_replace({trimmed}, 'Z|[-+]..:..', '') AS TIMESTAMP_NTZ)"
    )
    offset = _extract_number(
        f"replace(substr({trimmed}, 17), ':', '')", "([-+][0-9]++)"
    )
    offset_minutes = f"coalesce(int({offset} / 100) * 60 + int({offset} % 100), 0)"
    return (
        f"IF({is_valid}, {local_ts} - make_dt_interval(0, 0, {offset_minutes}), NULL)"
    )


def parse_number(text: str) -> str:
    """Parse a decimal with optional sign and exponent: ' -1.5e3' -> -1500."""
    return (
        f"IF({matches(text, f' *+{SCIENTIFIC} *+')}, try_cast({text} AS DOUBLE), NULL)"
    )


def parse_first_number(text: str) -> str:
    """Extract the first unsigned decimal in the string: 'after 36 months' -> 36."""
    return _extract_number(text, r"([0-9]++\.?[0-9]*+)")


def parse_percentage_points(text: str) -> str:
    """Strip percent signs and parse the number: '7.5%' -> 7.5."""
    return parse_number(f"replace({text}, '%', '')")


def parse_tenure(text: str) -> str:
    """Parse a duration: '10+ years' -> 10, '< 1 year' -> 0.5, 'n/a' -> null."""
    return (
        f"CASE WHEN contains({text}, 'n/a') THEN NULL WHEN contains({text}, '<') THEN 0.5D"
        f" ELSE {parse_first_number(text)} END"
    )


def parse_quantity(text: str) -> str:
    """Parse a percentage, currency, measurement or number: '7.5%' -> 0.075, '$1,000' -> 1000."""
    cleaned = f"IF(contains({text}, ','), regexp_replace({text}, '(?<=[0-9]),(?=[0-9])', ''), {text})"
    non_currency_lookahead = rf"(?={NUMBER} *+(?:[A-Za-z]|%? *+\z))"
    number = _extract_number(
        cleaned, rf"^ *+(?:[$€] *+|{non_currency_lookahead})({NUMBER})"
    )
    is_percentage = (
        f"contains({text}, '%') AND {matches(cleaned, f' *+{NUMBER} *+% *+')}"
    )
    return f"{number} / IF({is_percentage}, 100, 1)"
