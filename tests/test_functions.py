import itertools
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bylines.functions import (
    as_count,
    distinct_values,
    fold_name,
    host,
    iso_weekday,
    list_size,
    utc_date,
    utc_month,
    weekday_name,
    word_count,
    words_of,
)
from bylines.functions.columns import WIDE_COUNTS
from tests.support import parse_utc, count_words, make_df, collect_sorted_tuples


def evaluate(spark, column_fn, values, data_type: str = "string") -> list:
    """Apply a column function to each value and return the results in input order.

    The shuffle stops Spark from evaluating the rows during planning, so the generated code is exercised.
    """
    df = make_df(
        spark, list(enumerate(values)), f"number int, value {data_type}"
    ).repartition(1)
    return [
        result
        for _, result in collect_sorted_tuples(
            df.select("number", column_fn("value").alias("result"))
        )
    ]


def test_word_count_edge_cases(spark):
    expected = {
        None: None,
        "": 1,
        ",": 1,
        " ": 0,
        ", ": 0,
        "a ": 1,
        " a": 2,
        " ,a": 2,
        "a  b": 3,
        "a,b": 1,
        "a, b": 2,
        "a\tb\nc": 1,
        "a\u00a0b": 1,
        "a \n": 2,
        "  a  b  ": 5,
        "word " * 20_000: 20_000,
    }
    assert evaluate(spark, word_count, expected) == list(expected.values())


def test_word_count_matches_reference_on_all_short_texts(spark):
    texts = [
        "".join(chars)
        for length in range(7)
        for chars in itertools.product("a ,", repeat=length)
    ]
    assert evaluate(spark, word_count, texts) == [count_words(text) for text in texts]


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(st.text(st.sampled_from(" ,") | st.characters(codec="utf-8")), min_size=20)
)
def test_word_count_matches_reference_on_arbitrary_text(spark, texts):
    assert evaluate(spark, word_count, texts) == [count_words(text) for text in texts]


def test_calendar_fields_are_in_utc(spark):
    timestamps = [
        parse_utc("2024-03-31 23:59:59.999999"),
        parse_utc("2024-04-01 00:00"),
        parse_utc("1969-12-31 23:59:59.5"),
        None,
    ]

    def extract_field(column_fn) -> list:
        return evaluate(spark, column_fn, timestamps, "timestamp")

    assert extract_field(utc_date) == [
        date(2024, 3, 31),
        date(2024, 4, 1),
        date(1969, 12, 31),
        None,
    ]
    assert extract_field(utc_month) == [
        date(2024, 3, 1),
        date(2024, 4, 1),
        date(1969, 12, 1),
        None,
    ]
    assert extract_field(iso_weekday) == [7, 1, 3, None]
    assert extract_field(lambda column: weekday_name(iso_weekday(column))) == [
        "Sunday",
        "Monday",
        "Wednesday",
        None,
    ]


def test_array_functions_handle_null_arrays_and_elements(spark):
    arrays = [None, [], [None], ["b", None, "a", "b", ""]]
    assert evaluate(spark, list_size, arrays, "array<string>") == [0, 0, 1, 5]
    assert evaluate(spark, distinct_values, arrays, "array<string>") == [
        [],
        [],
        [],
        ["b", "a", ""],
    ]


def test_fold_name_normalizes_only_case_whitespace_and_unicode_form(spark):
    expected = {
        None: None,
        " \t": "",
        " ADA\u00a0\u2003Berg\n": "ada berg",
        "Jose\u0301": "josé",
        "Groß": "groß",
        "IRIS": "iris",
        "ΟΔΟΣ": "οδος",
        "\ufb01n": "\ufb01n",
    }
    assert evaluate(spark, fold_name, expected) == list(expected.values())


def test_words_of_splits_on_non_letters(spark):
    assert evaluate(spark, words_of, [None, "12, ...", "Über-Mut,\tja!"]) == [
        [],
        [],
        ["über", "mut", "ja"],
    ]


def test_extracts_normalized_host_from_url(spark):
    expected = {
        "HTTPS://WWW.Wire.example:8080/a": "wire.example",
        "http://www.www.wire.example?a": "www.wire.example",
        "http://wire.example#top": "wire.example",
        "http://www./a": "",
        " https://wire.example": "",
        "mailto:desk@wire.example": "",
        None: "",
    }
    assert evaluate(spark, host, expected) == list(expected.values())


def test_as_count_fails_on_int32_overflow_unless_wide_counts_enabled(spark, setting):
    setting("spark.sql.ansi.enabled", False)
    with pytest.raises(Exception, match=WIDE_COUNTS):
        evaluate(spark, as_count, [2**31], "bigint")
    setting(WIDE_COUNTS, True)
    assert evaluate(spark, as_count, [2**31], "bigint") == [2**31]
