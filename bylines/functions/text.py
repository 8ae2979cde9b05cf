"""Word counting, tokenisation and text normalisation."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    collate,
    isnotnull,
    lit,
    lower,
    octet_length,
    reflect,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    transform,
    trim,
    when,
)

from bylines.functions.columns import ColumnOrName, as_column
from bylines.functions.lists import distinct_values


def word_count(text: ColumnOrName) -> Column:
    """Return the number of words in the text, or null for null input.

    Equivalent to removing commas and splitting on spaces (U+0020 only). Empty tokens count unless they are
    trailing, so ``"a  b"`` has three words, ``"a, b "`` two, ``"a,b"`` and ``""`` one, and ``" "`` none.

    Counting spaces gives the same result as splitting in half the time. Commas matter
    only at the end of the text, where they can hide trailing spaces.
    """
    text = as_column(text)
    needs_trim = text.endswith(" ") | text.endswith(",")
    trimmed = when(needs_trim, rtrim(replace(text, lit(",")))).otherwise(text)
    space_count = octet_length(trimmed) - octet_length(replace(trimmed, lit(" ")))
    return space_count + when((trimmed == "") & text.contains(" "), 0).otherwise(1)


def lower_case(text: ColumnOrName) -> Column:
    """Lowercase text using the Unicode root locale; plain ``lower`` depends on the executor's JVM locale."""
    return lower(collate(text, "UNICODE")).cast("binary").cast("string")


def lower_case_values(values: ColumnOrName) -> Column:
    """Lowercase the elements of an array, then drop nulls and duplicates."""
    return distinct_values(transform(values, lower_case))


def fold_name(name: ColumnOrName) -> Column:
    """Normalise a name's Unicode form (NFC), case and whitespace."""
    # Spark has no normalisation function, but it ships ICU, which keeps the work in the JVM.
    compose_method = map(lit, ("com.ibm.icu.text.Normalizer", "compose"))
    nfc_name = when(isnotnull(name), reflect(*compose_method, name, lit(False)))
    return trim(regexp_replace(lower_case(nfc_name), r"\p{IsWhite_Space}+", " "))


def words_of(text: ColumnOrName) -> Column:
    """Split text into lowercase alphabetic tokens, in order; return an empty array for null input.

    Models only need consistent casing, so this uses the much faster built-in ``lower``.
    """
    return regexp_extract_all(
        lower(coalesce(text, lit(""))), lit(r"\p{IsAlphabetic}+"), 0
    )
