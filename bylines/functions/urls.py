"""URL helpers for article links, which may also contain paths, email addresses and free text."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract

from bylines.functions.columns import ColumnOrName, as_column
from bylines.functions.text import lower_case

_SCHEME_PATTERN = r"(?i)\Ahttps?://"


def is_web_address(address: ColumnOrName) -> Column:
    """Check whether the untrimmed address starts with ``http://`` or ``https://`` (case-insensitive)."""
    return as_column(address).rlike(_SCHEME_PATTERN)


def host(address: ColumnOrName) -> Column:
    """Extract a URL's lowercase host, stripping one leading ``www.``; return an empty string if there is no host."""
    return lower_case(
        regexp_extract(
            coalesce(address, lit("")), _SCHEME_PATTERN + r"(?:www\.)?([^/?#:]*)", 1
        )
    )
