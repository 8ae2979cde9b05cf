"""Tests for toxicity filtering. All insults are synthetic test data and target no one."""

import functools
import random

import pytest

from bylines.llm import levenshtein
from bylines.llm.levenshtein import LexiconAutomaton
from bylines.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.corpus import make_documents_df, replace_random_words, generate_text
from tests.support import get_physical_plan, make_df, collect_sorted_tuples

LABEL_SCHEMA = "doc_id long, label int"


@pytest.fixture(scope="module")
def untrained(spark):
    return fit_toxicity(make_documents_df(spark, []), make_df(spark, [], LABEL_SCHEMA))


def get_rejected_texts(spark, model, texts: list[str]) -> list[str]:
    scores = collect_sorted_tuples(
        score_toxicity(make_documents_df(spark, list(enumerate(texts))), model),
        "doc_id",
        "score",
    )
    return [texts[doc_id] for doc_id, score in scores if score >= 0.5]


def test_flags_misspelt_insults_but_not_quotations(spark, untrained):
    abusive_texts = [
        "What an IDIOT!!",
        "such an 1d10t",
        "you idoit",
        "st*pid morron",
        "you imbicile",
        "He said so. Idiot.",
        'A "fine" idiot with a "plan"',
        "It's the idiot's fault, isn't it",
    ]
    benign_texts = [
        'The sign read "idiot" in red.',
        "She called him an idiot.",
        "The word “moron” was once a diagnosis.",
        "He wrote: 'you stupid fool', and later apologised.",
        "You know the idiom about the moon and the moon.",
        "an idiosyncratic oxymoron",
    ]
    assert (
        get_rejected_texts(spark, untrained, abusive_texts + benign_texts)
        == abusive_texts
    )


def test_handles_edge_case_rows(spark, untrained):
    long_text = generate_text(1, 500_000)
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, f"{long_text} idiot"),
        (None, "kind"),
        (5, "😀 moron"),
        (5, "😀 moron"),
    ]
    documents_df = make_documents_df(spark, rows)
    filtered_df = drop_toxic(documents_df, untrained)
    assert (
        filtered_df.dtypes == documents_df.dtypes
        and "Exchange" not in get_physical_plan(filtered_df)
    )
    assert collect_sorted_tuples(filtered_df, "doc_id") == [(None,), (1,), (2,), (3,)]
    mention = {"term": "moron", "edits": 0, "start": 2, "end": 7, "context": 1.0}
    assert (
        collect_sorted_tuples(
            score_toxicity(documents_df.filter("doc_id = 5"), untrained), "mentions"
        )
        == [([mention],)] * 2
    )
    assert score_toxicity(make_documents_df(spark, []), untrained).isEmpty()


def test_learns_terms_ignoring_near_duplicates_and_similar_clean_words(spark):
    toxic = [
        f"{generate_text(seed)} zwirgle {generate_text(-seed, 9)} zwirgle"
        for seed in range(30)
    ]
    base_text = generate_text("copied", 100) + " zwirgle zwirgle lighthouse keeper"
    toxic += [replace_random_words(base_text, seed, 8) for seed in range(200)]
    clean = [
        generate_text(f"clean {seed}") + " zwingle" * (seed % 9 == 0)
        for seed in range(200)
    ]
    labels = [(n, int(n < len(toxic))) for n in range(len(toxic + clean))] + [
        (0, 0),
        (1, None),
        (None, 1),
        (9999, 1),
    ]
    model = fit_toxicity(
        make_documents_df(spark, list(enumerate(toxic + clean))),
        make_documents_df(spark, labels, LABEL_SCHEMA),
    )
    abusive_texts = ["zwirgle, zwirgle", "you zwirgel, you zvirgle"]
    assert (
        get_rejected_texts(
            spark,
            model,
            [
                *abusive_texts,
                "you zwingle zwingle",
                "lighthouse keeper " * 2,
                generate_text("new"),
            ],
        )
        == abusive_texts
    )


def test_learns_stem_from_rare_word_forms(spark):
    suffixes = [
        "ig",
        "ig",
        "ig",
        "ung",
        "ung",
        "ung",
        "heit",
        "sam",
        "bar",
        "haft",
        "lein",
        "tum",
    ]
    toxic = [
        f"{generate_text(n)} zwirg{suffix} {generate_text(-n, 9)} zwirg{suffix}"
        for n, suffix in enumerate(suffixes)
    ]
    toxic += [
        f"{generate_text(n + 50)} {word} and {word}"
        for n, word in enumerate(["quaxolt", "quaxiny"] * 8)
    ]
    clean = [f"{generate_text(f'clean {n}')} quax{'e' * n}" for n in range(1, 20)]
    clean += [generate_text(f"plain {n}") + " zwirgonaut" * (n < 2) for n in range(200)]
    labels_df = make_df(
        spark,
        [(n, int(n < len(toxic))) for n in range(len(toxic + clean))],
        LABEL_SCHEMA,
    )
    model = fit_toxicity(
        make_documents_df(spark, list(enumerate(toxic + clean))), labels_df
    )
    abusive_texts = [
        "zwirgoso, Zwirgesque",
        "you zvirgung, you zwrigig",
        "quaxolt quaxiny",
    ]
    assert (
        get_rejected_texts(
            spark,
            model,
            [*abusive_texts, "zwirgonaut zwirgonaut", "quaxaurus quaxaurus"],
        )
        == abusive_texts
    )


def test_configured_stem_matches_any_suffix_but_allows_no_edits(spark):
    model = fit_toxicity(
        make_documents_df(spark, []),
        make_df(spark, [], LABEL_SCHEMA),
        insults=["idiot", "idiot-"],
    )
    abusive_texts = ["idiot", "IDIOTICALLY", "1d10ten", "idiotы", "you idoit"]
    assert (
        get_rejected_texts(
            spark, model, [*abusive_texts, "idiomatically", "unidiotic", "idi"]
        )
        == abusive_texts
    )
    mentions = (
        score_toxicity(make_documents_df(spark, [(1, "an idiot, idiots")]), model)
        .first()
        .mentions
    )
    assert [(mention.term, mention.start, mention.end) for mention in mentions] == [
        ("idiot-", 3, 8),
        ("idiot-", 10, 16),
    ]


def test_long_text_tolerates_sparse_terms_also_seen_in_clean_texts(spark):
    toxic = [
        f"{generate_text(seed)} zwirgle {generate_text(-seed, 9)} zwirgle"
        for seed in range(40)
    ]
    clean = [
        generate_text(f"clean {seed}", 600) + " zwirgle" * (seed < 2)
        for seed in range(200)
    ]
    labels_df = make_df(
        spark,
        [(n, int(n < len(toxic))) for n in range(len(toxic + clean))],
        LABEL_SCHEMA,
    )
    model = fit_toxicity(
        make_documents_df(spark, list(enumerate(toxic + clean))), labels_df
    )
    sparse_text, dense_text = (
        f"{generate_text('new', 20_000 // occurrences)} zwirgle " * occurrences
        for occurrences in (3, 100)
    )
    abusive_texts = [
        "zwirgle zwirgle",
        dense_text,
        f"{sparse_text} you idiot, you moron",
    ]
    assert (
        get_rejected_texts(spark, model, [*abusive_texts, sparse_text]) == abusive_texts
    )


def test_empty_lexicon_rejects_nothing(spark):
    model = fit_toxicity(
        make_documents_df(spark, []), make_df(spark, [], LABEL_SCHEMA), insults=[]
    )
    assert get_rejected_texts(spark, model, ["you idiot", ""]) == []


@functools.cache
def distance(left: str, right: str) -> int:
    if not left or not right:
        return len(left + right)
    substitution_cost = distance(left[1:], right[1:]) + (left[0] != right[0])
    costs = [
        substitution_cost,
        distance(left[1:], right) + 1,
        distance(left, right[1:]) + 1,
    ]
    if len(left) > 1 and left[1::-1] == right[:2]:
        costs.append(distance(left[2:], right[2:]) + 1)
    return min(costs)


def test_automaton_matches_brute_force_edit_distance(monkeypatch):
    monkeypatch.setattr(levenshtein, "_MAX_STATES", 100)
    rng = random.Random(1)
    terms = sorted(
        {"".join(rng.choices("abcd", k=rng.randint(2, 7))) for _ in range(20)}
    )
    max_edits = [rng.randint(0, 2) for _ in terms]
    automaton = LexiconAutomaton(terms, max_edits)
    for _ in range(3):
        words = ["".join(rng.choices("abcdx", k=rng.randint(1, 8))) for _ in range(300)]
        expected = []
        for word in words:
            matches = [
                (distance(word, term), n)
                for n, term in enumerate(terms)
                if distance(word, term) <= max_edits[n]
            ]
            expected += [(word, *min(matches))] if matches else []
        text = ", ".join(words)
        assert [
            (text[start:end], edits, term_index)
            for start, end, term_index, edits in zip(*automaton.find(text))
        ] == expected
