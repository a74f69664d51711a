import math
from datetime import date

import pytest

from tablewright.functions import parsing
from tablewright.functions.expressions import (
    with_sql_columns,
    literal,
    quote_identifier,
)
from tablewright.functions.schema import ROW_INDEX, data_columns, deduplicate_names


def parse_texts(frame, parser, texts):
    df = frame("text STRING", [(text,) for text in texts])
    return dict(df.selectExpr("text", parser("text")).collect())


def test_literals_round_trip_through_sql(spark):
    values = [
        "it's",
        "a\\b\\",
        "${spark.app.name}",
        "line\nbreak",
        "\U0001f600",
        "",
        "%_\\%",
    ]
    values += [0.1, -1e-300, 5e-324, math.inf, -(2**63), True, None]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_supports_special_characters_in_column_names(frame):
    names = ["a.b", "c`d", "e f", "$ {x}", "größe", "1"]
    df = frame(", ".join(f"c{i} INT" for i in range(6)), [range(6)]).toDF(*names)
    doubled = with_sql_columns(
        df, **{name: f"2 * {quote_identifier(name)}" for name in names}
    )
    assert doubled.columns == names and list(doubled.first()) == [0, 2, 4, 6, 8, 10]


def test_quote_identifier_rejects_variable_substitution():
    with pytest.raises(ValueError, match="Rename"):
        quote_identifier("${env:HOME}")


def test_data_columns_excludes_reserved_and_nested_columns(frame):
    df = frame(f"{ROW_INDEX} BIGINT, a DECIMAL(9, 2), b ARRAY<INT>, c DATE", [])
    assert data_columns(df) == ["a", "c"]


def test_deduplicate_names_uses_smallest_available_suffix():
    assert deduplicate_names(["a", "a__dup1", "a", "a"]) == [
        "a",
        "a__dup1",
        "a__dup2",
        "a__dup3",
    ]
    assert deduplicate_names(["a", "A"], str.lower) == ["a", "A__dup1"]


def test_parse_quantity(frame):
    valid = {
        "7.5%": 0.075,
        " 9 % ": 0.09,
        "$1,000": 1000,
        " € 48,500.00x": 48500,
        "$5%": 5,
    }
    valid |= {
        "36 months": 36,
        "5kg": 5,
        "-.5": -0.5,
        "1,2,3": 123,
        "1e5": 1,
        "5 a %": 5,
    }
    invalid = dict.fromkeys(
        ["", "NaN", "-", "12.", "5% off", "1, 000", "5\n", "٣", "$", None]
    )
    assert (
        parse_texts(frame, parsing.parse_quantity, valid | invalid) == valid | invalid
    )


def test_parse_tenure(frame):
    expected = {
        "< 1 year": 0.5,
        "10+ years": 10,
        "> 2.5 y": 2.5,
        "< n/a": None,
        "some": None,
    }
    assert parse_texts(frame, parsing.parse_tenure, expected) == expected


def test_parse_number_is_stricter_than_cast(frame):
    expected = {" -1.5e3 ": -1500, "12.": 12, "1d": None, "NaN": None, "Infinity": None}
    assert parse_texts(frame, parsing.parse_number, expected) == expected


@pytest.mark.parametrize(
    ("date_format", "text", "value", "misfits"),
    [
        (
            "yyyy-MM-dd",
            " 2020-02-29",
            date(2020, 2, 29),
            ["2023-02-30", "9999-12-31", "2020-1-2"],
        ),
        ("MM/dd/yyyy", "10/28/1678", date(1678, 10, 28), ["13/01/2018", "10/28/1677"]),
        (
            "Mon-yyyy",
            "fEB-2261",
            date(2261, 2, 1),
            ["Abc-2012", "Feb-2262", "Feb-2012\n"],
        ),
        ("yyyy", "2020", date(2020, 1, 1), ["12:30", "٢٠٢٠", "0000", ""]),
    ],
)
def test_parse_date(frame, date_format, text, value, misfits):
    expected = {text: value} | dict.fromkeys(misfits)
    assert (
        parse_texts(frame, lambda sql: parsing.parse_date(sql, date_format), expected)
        == expected
    )


def test_parse_csv_fields(frame):
    long_field = 'x""' * 50_000
    expected = {"a,,b,": ["a", "", "b", ""], '"a,""b""",\\,""': ['a,"b"', "\\", ""]}
    expected |= {f'"{long_field}",1': [long_field.replace('""', '"'), "1"]}
    expected |= dict.fromkeys(['a"b', '"a" ,b', '"a', ' "a"'])
    assert parse_texts(frame, parsing.parse_csv_fields, expected) == expected
