"""Column expressions that use only built-in Spark functions and are independent of the session time zone."""

from bylines.functions.columns import ColumnOrName, as_column, as_count
from bylines.functions.lists import distinct_values, list_size, or_empty
from bylines.functions.text import (
    fold_name,
    lower_case,
    lower_case_values,
    word_count,
    words_of,
)
from bylines.functions.times import (
    article_time,
    iso_weekday,
    utc_date,
    utc_instant,
    utc_month,
    weekday_name,
)
from bylines.functions.urls import host, is_web_address

__all__ = [
    "ColumnOrName",
    "article_time",
    "as_column",
    "as_count",
    "distinct_values",
    "fold_name",
    "host",
    "is_web_address",
    "iso_weekday",
    "list_size",
    "lower_case",
    "lower_case_values",
    "or_empty",
    "utc_date",
    "utc_instant",
    "utc_month",
    "weekday_name",
    "word_count",
    "words_of",
]
