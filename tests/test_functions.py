"""Tests for column expressions. The edge-case and malformed inputs are synthetic."""

import csv
import io
from datetime import date, datetime
from decimal import Decimal
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, struct, transform

from quayline.functions import delimited, html, paths, text, times, values
from quayline.schemas import CARGO_FACT, Field, fields_from_headers


def evaluate(spark, expression, inputs):
    df = spark.createDataFrame([(value,) for value in inputs], "value string")
    return [result for (result,) in df.select(expression("value")).collect()]


def assert_expression_results(spark, expression, cases: dict):
    assert dict(zip(cases, evaluate(spark, expression, cases))) == cases


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo"])
def test_timestamp_parsing_is_strict_and_ignores_session_config(
    spark, set_conf, ansi, zone
):
    set_conf({"spark.sql.ansi.enabled": ansi, "spark.sql.session.timeZone": zone})
    invalid = [
        "31/02/2024 10:00:00",
        "5/3/2023 10:00:00",
        "01/01/2024 24:00:00",
        "01/01/2024",
    ]
    invalid += [
        "01/01/2024 10:00:00\n",
        "01/01/0000 00:00:00",
        "2024-01-01 10:00:00",
        "",
        None,
    ]
    cases = {
        "02/10/2024 07:00:01": datetime(2024, 10, 2, 7, 0, 1),
        "29/02/2024 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "04/11/2018 00:30:00": datetime(2018, 11, 4, 0, 30),
        "10/10/1582 00:00:00": datetime(1582, 10, 10),
        **dict.fromkeys(invalid),
    }
    assert_expression_results(spark, values.parse_time, cases)
    assert_expression_results(
        spark, lambda column: times.from_seconds(times.parse_seconds(column)), cases
    )


def test_month_expressions(spark):
    def build_month_struct(column):
        timestamp = values.parse_time(column)
        next_month = times.month_from_number(times.month_number(timestamp) + 1)
        return struct(
            times.month_label(timestamp), times.month_start(timestamp), next_month
        )

    cases = {
        "31/12/2023 23:59:59": ("12", date(2023, 12, 1), date(2024, 1, 1)),
        "01/03/1969 00:00:00": ("03", date(1969, 3, 1), date(1969, 4, 1)),
        None: (None, None, None),
    }
    assert_expression_results(spark, build_month_struct, cases)


def test_parses_numbers_with_decimal_comma(spark):
    invalid = [
        "1.5",
        " 1",
        "1,",
        ",5",
        "+1",
        "1e3",
        "1,1234567",
        "1" * 13,
        "٣",
        "1\n",
        "",
        None,
    ]
    cases = {
        "-12,5": Decimal("-12.5"),
        "007": 7,
        "999999999999,999999": Decimal("9" * 12 + ".999999"),
    }
    assert_expression_results(
        spark, values.parse_number, cases | dict.fromkeys(invalid)
    )
    assert_expression_results(
        spark,
        values.parse_positive_number,
        {"0,000001": Decimal("1e-6"), "0,0": None, "-1": None},
    )


def test_parses_typed_fields(spark):
    assert_expression_results(
        spark,
        values.parse_id,
        {"0042": 42, "9" * 18: 10**18 - 1, "1" * 19: None, "-1": None},
    )
    assert_expression_results(
        spark,
        values.parse_year,
        {"2024": 2024, "0999": 999, "999": None, "2024.0": None},
    )
    assert_expression_results(
        spark,
        values.parse_flag,
        {"true": True, "false": False, "True": None, "1": None},
    )
    assert_expression_results(
        spark,
        values.parse_month,
        {"2024-02": date(2024, 2, 1), "2024-13": None, "2024-2": None},
    )
    iso_cases = {"2024-02-29T01:02:03.450": datetime(2024, 2, 29, 1, 2, 3, 450_000)}
    assert_expression_results(
        spark, values.parse_iso_time, iso_cases | {"2024-02-29T01:02:03": None}
    )


def test_placeholder_matching_is_exact_and_case_sensitive(spark):
    near_misses = ["valor discrepante", " N/A", "N/a", "none", "-"]
    cases = dict.fromkeys([*values.MISSING_TOKENS, "Valor Discrepante"], True)
    assert len(cases) == 20
    assert_expression_results(
        spark, values.is_placeholder, cases | dict.fromkeys(near_misses, False)
    )


def test_split_list_preserves_order_duplicates_and_non_numeric_tokens(spark):
    cases = {
        " 2024,\t2023\r\n\n,Ano,2024\xa0": ["2024", "2023", "Ano", "2024"],
        "": [],
        None: None,
    }
    assert_expression_results(spark, text.split_list, cases)


def test_accents_are_composed(spark):
    assert_expression_results(
        spark,
        text.compose,
        {"mare\N{COMBINING ACUTE ACCENT}": "maré", "": "", None: None},
    )


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.lists(st.text('a;"\\ é\t'), min_size=1), min_size=10), st.booleans())
def test_split_fields_round_trips_csv_writer_output(spark, rows, quote_all):
    buffer = io.StringIO()
    quoting = csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
    csv.writer(buffer, delimiter=";", quoting=quoting).writerows(rows)
    assert (
        evaluate(spark, delimited.split_fields, buffer.getvalue().splitlines()) == rows
    )


def test_very_long_values_do_not_overflow_the_stack(spark):
    assert evaluate(spark, delimited.split_fields, ['"' + 'a""' * 200_000 + '";b']) == [
        ['a"' * 200_000, "b"]
    ]
    anchor = "<a " + 'x="1" ' * 50_000 + "href='h'>" + "<b>t</b>" * 50_000
    assert evaluate(spark, html.anchors, [f"{anchor}</a>"]) == [[anchor]]


def test_text_is_split_only_at_record_boundaries(spark):
    cases = {"ab\r\ncdefgh\n\ni": ["ab\r\n", "cdefgh\n", "\ni"], "ab": ["ab"], "": [""]}
    cases["\n\n\n\n\nhead\nrow"] = ["\n\n\n\n\nhead\n", "row"]
    cases['h\n"a\nb\n";c\r\n5" x\nd'] = ["h\n", '"a\nb\n";c\r\n', '5" x\n', "d"]
    assert_expression_results(
        spark, lambda column: delimited.split_at_record_boundaries(column, 3), cases
    )


def test_field_count_matches_split_fields(spark):
    lines = [
        "".join(chars) for size in range(1, 7) for chars in product('a;"', repeat=size)
    ]
    parsed_rows = evaluate(spark, delimited.split_fields, lines)
    assert evaluate(spark, delimited.field_count, lines) == list(map(len, parsed_rows))


def test_extracts_anchors_from_malformed_html(spark):
    def extract_links(column):
        anchors = html.anchors(html.strip_comments(column))
        return transform(
            anchors, lambda a: array(html.anchor_href(a), html.anchor_text(a))
        )

    cases = {
        "<a href=txt/2024.zip>bare</a>": [["txt/2024.zip", "bare"]],
        "<a href>no value</a><a hreflang='pt'>none</a>": [["", "no value"]],
        "<a href='1'>unclosed<a href='2'>next": [["1", "unclosed"], ["2", "next"]],
        "<a href='1'><img alt='</a>'>shown</a>": [["1", "shown"]],
        "<a href='1'>x</a><!-- never closed <a href='2'>y</a>": [["1", "x"]],
    }
    assert_expression_results(spark, extract_links, cases)


def test_subject_paths(spark):
    invalid = ["r/2024/2023Carga.txt", "r/2024/2024carga.txt", "r/2024/x/2024Carga.txt"]
    invalid += [
        "2024/2024Carga.txt",
        "r/2024/2024Carga.txt.bak",
        "r/2024/2024CargaXtxt",
    ]
    assert_expression_results(
        spark,
        paths.is_subject_file,
        {"r/2024/2024Carga_Rio.txt": True} | dict.fromkeys(invalid, False),
    )
    assert_expression_results(
        spark, paths.year_of, {"r/2024/a/b": 2024, "r/2024": None, "r/2024_old/a": None}
    )
    with pytest.raises(ValueError, match="Cargo"):
        paths.is_subject_file("value", ["Cargo"])


def test_undeclared_headers_are_normalized_to_unique_column_names():
    assert fields_from_headers(
        ["Observação", "observacao", "PESO_LIQUIDO", "%"], beside=CARGO_FACT
    ) == (
        Field("observacao", "Observação"),
        Field("observacao_2", "observacao"),
        Field("peso_liquido_2", "PESO_LIQUIDO_2"),
        Field("column", "%"),
    )
