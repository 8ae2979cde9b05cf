"""Tests for secret scanning. All credentials are fake."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bylines.llm import queries
from bylines.llm.secret_scan import (
    WINDOW_CHARS,
    SecretRule,
    find_secrets,
    build_trigram_index,
)
from bylines.llm.trigram_query import MATCH_ALL, AllOf, AnyOf, build_trigram_query
from tests.llm.corpus import make_documents_df
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    read_parquet_file,
    collect_records,
    collect_sorted_tuples,
)

FAKE_ACCESS_KEY = "AKIA" + "MADEUP0" * 3
HEX_SECRET = "0123456789abcdef" * 2

REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]


def reference_secret_scan(text: str | None) -> list[dict]:
    spans = [
        {
            "kind": kind,
            "start": match.start(),
            "end": match.end(),
            "value_start": match.start(value_group),
        }
        for kind, pattern, value_group, min_length in REFERENCE_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[value_group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span["start"])


def matches_query(query, text: str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if isinstance(query, AllOf) else any)(
        matches_query(part, text) for part in query.parts
    )


def test_edge_case_rows_match_full_scan_without_python_udfs(spark, as_if_large):
    rows = [
        (
            1,
            f"😀 é API_KEY = '{HEX_SECRET}' and {FAKE_ACCESS_KEY}, {FAKE_ACCESS_KEY[:19]} {HEX_SECRET[:23]}",
        ),
        (2, "token=token = made-up-value; PassWd\":'abcdef secret:abcde"),
        (3, "toKen=made-up-value akia" + FAKE_ACCESS_KEY[4:]),
        (
            4,
            "x" * (WINDOW_CHARS - 1)
            + FAKE_ACCESS_KEY
            + " y" * WINDOW_CHARS
            + "apikey:made-up",
        ),
        (5, "token=made-up " * 5_000),
        (-7, f"{FAKE_ACCESS_KEY}\n{FAKE_ACCESS_KEY}"),
        (2**62, FAKE_ACCESS_KEY),
        (8, None),
        (9, ""),
        (None, FAKE_ACCESS_KEY),
        (None, None),
        (10, FAKE_ACCESS_KEY),
        (10, FAKE_ACCESS_KEY),
        (10, "nothing"),
    ]
    secrets_df = find_secrets(make_documents_df(spark, rows))
    assert_same_rows(
        secrets_df,
        [
            {"doc_id": doc_id, "spans": reference_secret_scan(text)}
            for doc_id, text in rows
        ],
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(secrets_df))


def test_prebuilt_index_selects_candidates_for_new_rules(spark):
    rows = [(1, "see TICKET-123"), (2, "ticket-456"), (100, "TICKET-789 1234")]
    index = build_trigram_index(make_documents_df(spark, rows[:2]))
    rules = [SecretRule("ticket", r"TICKET-\d+"), SecretRule("number", r"\d{4}")]
    assert collect_sorted_tuples(
        find_secrets(make_documents_df(spark, rows), rules, index)
    ) == [
        (1, [{"kind": "ticket", "start": 4, "end": 14, "value_start": 4}]),
        (2, []),
        (100, [{"kind": "number", "start": 11, "end": 15, "value_start": 11}]),
    ]


def test_detects_known_credential_formats(spark):
    texts = [
        "-----BEGIN MADE UP PRIVATE KEY-----",
        "ghp_" + "x" * 36,
        "xoxb-" + "x" * 24,
        ".".join(["eyJ" + "x" * 20] * 3),
    ]
    row = find_secrets(make_documents_df(spark, [(1, " ".join(texts))])).first()
    assert [span.kind for span in row.spans] == [
        "private_key",
        "github",
        "slack",
        "jwt",
    ]


def test_handles_empty_input(spark):
    assert find_secrets(make_documents_df(spark, [])).isEmpty()


def test_query_matches_full_scan(spark, data_dir):
    actual = {
        row["doc_id"]: row
        for row in collect_records(queries.secret_spans(spark, str(data_dir)))
    }
    documents = read_parquet_file(data_dir / "documents.parquet")
    assert len(actual) == len(documents) and any(
        row["spans"] for row in actual.values()
    )
    for document in documents:
        spans, row = reference_secret_scan(document["text"]), actual[document["doc_id"]]
        serialized_spans = ",".join(
            "{kind}:{start}:{end}".format(**span) for span in spans
        )
        assert (
            row["base_sha256"] == hashlib.sha256(serialized_spans.encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == serialized_spans.count(kind)
            for kind, *_ in REFERENCE_RULES
        )


def test_builds_trigram_query_from_regex():
    assert build_trigram_query("Abcd[0-9]+") == AllOf(frozenset({"abc", "bcd"}))
    assert build_trigram_query("ab[cd]") == AnyOf(frozenset({"abc", "abd"}))
    assert build_trigram_query("abc.*(?:def)+") == AllOf(frozenset({"abc", "def"}))


@pytest.mark.parametrize(
    "pattern",
    ["[0-9a-f]{24,}", "abc|d", "(abc)?", r"abc\p{L}", "ab[c-e&&[^d]]", "(?iu)key"],
)
def test_unindexable_patterns_fall_back_to_full_scan(pattern):
    assert build_trigram_query(pattern) == MATCH_ALL


PATTERNS = st.recursive(
    st.sampled_from(["a", "B", "abc", "cab", "é", "[ab]", "[a-z]", "[^a]", "."]),
    lambda children: st.one_of(
        st.lists(children, min_size=2, max_size=4).map("".join),
        st.lists(children, min_size=2, max_size=3).map(
            lambda branches: f"(?:{'|'.join(branches)})"
        ),
        st.tuples(
            children, st.sampled_from(["?", "*", "+", "{2}", "{1,2}", "{4}"])
        ).map(lambda pair: "(%s)%s" % pair),
    ),
    max_leaves=8,
)


@settings(max_examples=150, deadline=None, derandomize=True)
@given(PATTERNS, st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    assert matches_query(
        build_trigram_query(pattern),
        data.draw(st.from_regex(pattern, fullmatch=True, alphabet="abcBéz")),
    )
