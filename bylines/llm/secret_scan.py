"""Finding credentials in texts through an inverted index of trigrams, with built-in functions only.

Each rule's pattern becomes a Boolean query over trigrams. Posting lists are intersected to find its candidates, and
the pattern runs on those alone. A rule without a mandatory trigram runs on every text.

A posting list is stored in blocks of 64 ids, each one bit mask. However common a trigram is, no key grows with the
corpus, and intersecting lists is a bitwise AND.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    expr,
    getbit,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from bylines.llm.documents import text_or_empty
from bylines.llm.prefixes import running_sums
from bylines.llm.trigram_query import (
    MATCH_ALL,
    AllOf,
    Query,
    build_trigram_query,
    trigrams_in,
)
from bylines.operators.skew import Lookup
from bylines.workspace import Workspace

# Longer texts are indexed in overlapping windows, which bounds the trigrams that are in memory at once.
WINDOW_CHARS = 2**16

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, value_start: int>>"


@dataclass(frozen=True)
class SecretRule:
    """A ``kind`` of secret. A match of ``pattern`` counts if its value has at least ``min_length`` characters.

    The pattern is in Java's syntax and must not match the empty string. Its ``value_group`` must end the match.
    """

    kind: str
    pattern: str
    value_group: int = 0
    min_length: int = 1


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        value_group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Published formats of keys and tokens.
FORMAT_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("github", r"\bgh[opsur]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{20,}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{16,}"),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Per row: ``doc_id`` and its ``spans`` (``kind``, ``start``, ``end``), by start and then in the order of rules.

    A span is a whole match, in code points with the end excluded; its ``value_start`` is where the secret itself
    begins. A rule's matches are leftmost and do not overlap; those of different rules may. ``index`` is a stored
    ``trigram_index`` of the same documents. Without one, the posting lists that these rules read are built on the way.

    Texts of any length are searched whole; null and empty ones have no spans. Every row is answered by its own text,
    also if its id is null or repeated. An empty table gives no rows, and further columns are ignored.
    """
    if not rules:
        raise ValueError("there must be at least one rule")
    queries = {
        f"rule_{number}": build_trigram_query(rule.pattern)
        for number, rule in enumerate(rules)
    }
    indexed = {name: query for name, query in queries.items() if query != MATCH_ALL}
    texts = _with_posting_positions(documents)
    if indexed:
        wanted = sorted(set().union(*map(trigrams_in, indexed.values())))
        postings = (
            build_trigram_index(documents, wanted)
            if index is None
            else index.filter(col("trigram").isin(wanted))
        )
        candidates = Lookup(
            Workspace(documents.sparkSession, "secrets"),
            _intersect_postings(postings, indexed),
            "block",
        )
        texts = candidates.attach(texts, *indexed, spread_by="bit", how="left")

    def verified(number: int, name: str) -> Column:
        is_candidate = getbit(name, col("bit")) == 1 if name in indexed else lit(True)
        has_match = when(is_candidate, col("text").rlike(rules[number].pattern))
        return when(has_match, _matches(rules[number], number)).otherwise(array())

    found = sort_array(
        concat(*(verified(number, name) for number, name in enumerate(queries)))
    )
    kinds = lit([rule.kind for rule in rules])
    spans = transform(
        found,
        lambda span: struct(kinds[span.rule], span.start, span.end, span.value_start),
    )
    return texts.select("doc_id", spans.cast(_SPANS_SCHEMA).alias("spans"))


def build_trigram_index(
    documents: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """The posting lists of some or all ASCII trigrams, in lower case: ``trigram``, ``block`` and its ``members``.

    Store the full index sorted by trigram, and a scan for new rules reads only the lists that they ask for.
    """
    overlapping = regexp_extract_all(
        "text", lit(rf"(?s)(?=(.{{1,{WINDOW_CHARS + 2}}})).{{1,{WINDOW_CHARS}}}")
    )
    windows = when(octet_length("text") > WINDOW_CHARS, overlapping).otherwise(
        array("text")
    )
    pieces = _with_posting_positions(documents).select(
        "block", "bit", explode_outer(windows).alias("window")
    )
    shape = (
        r"\p{ASCII}{3}" if trigrams is None else _build_trie_pattern(sorted(trigrams))
    )
    present = array_distinct(regexp_extract_all("window", lit(f"(?i)(?=({shape}))")))
    postings = pieces.select("block", "bit", explode(present).alias("trigram"))
    lists = postings.groupBy(lower("trigram").alias("trigram"), "block")
    return lists.agg(expr("bit_or(shiftleft(1L, bit)) AS members"))


def _with_posting_positions(documents: DataFrame) -> DataFrame:
    """Each text with its place in the posting lists. Texts that share a place are candidates together."""
    place = coalesce(col("doc_id").cast("long"), xxhash64("text"))
    block = shiftright(place, 6)
    bit = place.bitwiseAND(63).cast("int")
    return documents.select(
        "doc_id", text_or_empty().alias("text"), block.alias("block"), bit.alias("bit")
    )


def _build_trie_pattern(texts: Sequence[str]) -> str:
    """A pattern for any of some sorted strings of one length, which tests each character only once."""
    if not texts[0]:
        return ""
    tails = {
        rf"\x{ord(head):02x}": [text[1:] for text in alike]
        for head, alike in groupby(texts, itemgetter(0))
    }
    branches = "|".join(
        head + _build_trie_pattern(rest) for head, rest in tails.items()
    )
    return branches if len(tails) == 1 else f"(?=[{''.join(tails)}])(?:{branches})"


def _intersect_postings(postings: DataFrame, queries: dict[str, Query]) -> DataFrame:
    """Per ``block`` that has candidates: their bit mask for each query, and their ``count``."""

    def members(query: Query) -> str:
        if isinstance(query, str):
            return f"coalesce(lists[string(X'{query.encode().hex()}')], 0L)"
        return (
            "("
            + (" & " if isinstance(query, AllOf) else " | ").join(
                sorted(map(members, query.parts))
            )
            + ")"
        )

    blocks = postings.groupBy("block").agg(
        expr("map_from_entries(collect_list(struct(trigram, members))) AS lists")
    )
    masks = blocks.selectExpr(
        "block", *(f"{members(query)} AS {name}" for name, query in queries.items())
    )
    return masks.withColumn("count", expr(f"bit_count({' | '.join(queries)})")).filter(
        "count > 0"
    )


def _matches(rule: SecretRule, number: int) -> Column:
    """A rule's spans. No function gives the places of all matches, so the lengths of matches and gaps are summed."""

    def lengths(group: int) -> Column:
        return transform(regexp_extract_all("text", lit(rule.pattern), group), length)

    def span(match: Column, end: Column) -> Column:
        fields = {
            "start": end - match.size,
            "rule": lit(number),
            "end": end,
            "value_start": end - match.value,
        }
        return when(
            match.value >= rule.min_length,
            struct(*(value.alias(name) for name, value in fields.items())),
        )

    def spans(matches: Column) -> Column:
        ends = running_sums(transform(matches, lambda match: match.gap + match.size))
        return array_compact(zip_with(matches, ends, span))

    gaps = transform(split("text", rule.pattern), length)
    measured = arrays_zip(gaps, lengths(0), lengths(rule.value_group))
    # Passing the matches through a list of one evaluates them once.
    return transform(
        array(measured.cast("array<struct<gap: int, size: int, value: int>>")), spans
    )[0]
