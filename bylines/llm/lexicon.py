"""Find lexicon terms in texts and score their context to distinguish abuse from quotation."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from bylines.llm.arrays import lengths_to_offsets
from bylines.llm.levenshtein import STEM_MARK, LexiconAutomaton

# Very long texts are searched in chunks split at word boundaries, which bounds the size of the automaton's arrays.
_TEXT_CHUNK_PATTERN = re.compile(r"(?s).{1,2000000}\S*")
_OPEN_QUOTE_PATTERN = re.compile(
    r"""(?<!\w)["'“„«‘‹](?=\S)(?:[^"'“”«»’›]|(?<=\w)['’](?=\w))*\Z"""
)
_CLOSING_QUOTE_PATTERN = re.compile(r"""["'“”»’›](?!\w)""")


@dataclass(frozen=True)
class ContextRules:
    """Rules that weight a match using up to ``window`` characters on each side, within its line. The default is 1.

    ``quoted`` applies inside quotation marks and ``reported`` up to three words after a ``reporting`` word; if both
    apply, they are multiplied. Otherwise, ``aimed`` applies if the sentence contains an ``addressing`` word.
    """

    window: int = 80
    quoted: float = 0.3
    reported: float = 0.3
    aimed: float = 1.75
    reporting: str = (
        "said|says|wrote|writes|called|calls|calling|quoted|quotes|words?|terms?|insults?|slurs?"
    )
    addressing: str = "you|your|yours|yourself|yourselves"

    def score(self, text: str, start: int, end: int) -> float:
        """Return the context weight for the word at ``text[start:end]``."""
        before = text[max(start - self.window, 0) : start].rpartition("\n")[2]
        after = text[end : end + self.window].partition("\n")[0]
        is_quoted = _CLOSING_QUOTE_PATTERN.search(after) and _OPEN_QUOTE_PATTERN.search(
            before + text[start]
        )
        is_reported = re.search(
            rf"(?i)\b(?:{self.reporting})(?:[^\w.!?]+\w+){{0,3}}[^\w.!?]+\Z", before
        )
        if is_quoted or is_reported:
            return (self.quoted if is_quoted else 1.0) * (
                self.reported if is_reported else 1.0
            )
        sentence = f"{re.split('[.!?]', before)[-1]} {re.split('[.!?]', after)[0]}"
        return (
            self.aimed
            if re.search(rf"(?i)\b(?:{self.addressing})\b", sentence)
            else 1.0
        )


class Mention(NamedTuple):
    """A match of ``term`` at edit distance ``edits``, spanning code points ``[start, end)`` of text number ``row``."""

    row: int
    term: int
    edits: int
    start: int
    end: int
    context: float


@dataclass
class Lexicon:
    """Lowercase terms for fuzzy matching. Terms of at least five letters allow one edit, and of at least nine, two.

    A stem, such as "idiot-", matches any suffix but allows no edits, and terms that start with it are reported as the
    stem. Words that are in the ``harmless`` allowlist or shorter than five letters only match a term exactly.
    """

    terms: Sequence[str]
    harmless: frozenset[str] = frozenset()
    context: ContextRules = ContextRules()

    @cached_property
    def heads(self) -> list[int]:
        """The canonical id of each term: that of its shortest stem, or its own if it has none."""
        term_ids = {term: term_id for term_id, term in enumerate(self.terms)}
        candidates = (
            [term[:end] + STEM_MARK for end in range(len(term) + 1)]
            for term in self.terms
        )
        return [
            next((term_ids[stem] for stem in stems if stem in term_ids), term_id)
            for term_id, stems in enumerate(candidates)
        ]

    @cached_property
    def _automaton(self) -> LexiconAutomaton:
        max_edits = [
            0 if term.endswith(STEM_MARK) else (len(term) >= 5) + (len(term) >= 9)
            for term in self.terms
        ]
        return LexiconAutomaton(self.terms, max_edits)

    def mentions(self, texts: Sequence[str]) -> Iterator[Mention]:
        """Yield all mentions in ``texts``, in order."""
        joined = "\n".join(texts)
        text_offsets = lengths_to_offsets([len(text) + 1 for text in texts])
        for chunk in _TEXT_CHUNK_PATTERN.finditer(joined):
            starts, ends, terms, distances = self._automaton.find(chunk[0])
            rows = (
                np.searchsorted(text_offsets, starts + chunk.start(), side="right") - 1
            )
            shift = chunk.start() - text_offsets[rows]
            matches = np.column_stack(
                [rows, terms, distances, starts + shift, ends + shift]
            )
            for row, term, edits, start, end in matches.tolist():
                is_exact_match = not edits and not self.terms[term].endswith(STEM_MARK)
                if (
                    is_exact_match
                    or end - start >= 5
                    and texts[row][start:end].lower() not in self.harmless
                ):
                    yield Mention(
                        row,
                        self.heads[term],
                        edits,
                        start,
                        end,
                        self.context.score(texts[row], start, end),
                    )
