"""Fuzzy matching of words in text against lexicon terms, within a maximum edit distance.

The Levenshtein automaton of a word is intersected with the lexicon trie: a DFA state is the set of trie nodes reachable
from the input so far, each with its minimum edit distance. States and transitions are built lazily and cached in a
table, so words with a common prefix share the work, and all words in a batch advance by one table lookup per letter.

An edit is an insertion, deletion or substitution of a letter, or a transposition of two adjacent letters.
"""

import unicodedata
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Leetspeak substitutions. Non-digit symbols count as part of a word only between two letters.
LOOKALIKES = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
    "*": "*",
}

# A term with this suffix is a stem, which matches any longer word that has the stem as its prefix.
STEM_MARK = "-"

_UNSEEN, _SEPARATOR, _SIGN, _LETTER = range(4)
_DEAD, _START = 0, 1
# The cached transition table is reset once it exceeds either limit.
_MAX_STATES, _MAX_CELLS = 2**17, 2**23

# (trie node, letter required next to complete a transposition, or 0 if none is pending)
_NfaState = tuple[int, int]


class Matches(NamedTuple):
    """Parallel arrays of start offsets, end offsets, lexicon term indices and edit distances for matched words."""

    starts: np.ndarray
    ends: np.ndarray
    terms: np.ndarray
    distances: np.ndarray


class LexiconAutomaton:
    """Case-insensitive matcher for words within edit distance ``edits[i]`` of ``terms[i]``.

    Selects the closest term, breaking ties by lexicon order. Letters after a stem do not add to the distance.
    """

    def __init__(self, terms: Sequence[str], edits: Sequence[int]):
        self._letters: dict[str, int] = {}
        self._children: list[dict[int, int]] = [{}]
        self._allowance = {0: max(edits, default=0)}
        self._ending = {}
        # The last node of a stem transitions on any letter to a dedicated wildcard node with a self-loop.
        self._tails: dict[int, int] = {}
        for term_idx, (term, max_edits) in enumerate(zip(terms, edits)):
            node, chars = 0, term.removesuffix(STEM_MARK)
            for letter in (
                self._letters.setdefault(_fold_char(char), len(self._letters) + 1)
                for char in chars
            ):
                if letter not in self._children[node]:
                    self._children[node][letter] = len(self._children)
                    self._children.append({})
                node = self._children[node][letter]
                self._allowance[node] = max(self._allowance.get(node, 0), max_edits)
            if chars != term:
                node = self._tail_of(node, max_edits)
            self._ending.setdefault(node, (term_idx, max_edits))
        self._kind_of = np.zeros(0x110000, np.uint8)
        self._letter_of = np.zeros(0x110000, np.int32)
        self._forget()

    def find(self, text: str) -> Matches:
        """Return the matching words in order of appearance. A word is a run of Unicode letters, marks and digits."""
        if len(self._states) > _MAX_STATES or self._table.size > _MAX_CELLS:
            self._forget()
        codepoints = np.frombuffer(text.encode("utf-32-le"), np.int32)
        starts, ends = self._words(codepoints)
        states = np.full(len(starts), _START)
        active_idx = np.arange(len(starts))
        offsets, active_states = starts, states
        while len(active_idx):
            states[active_idx] = active_states = self._advance(
                active_states, self._letter_of[codepoints[offsets]]
            )
            is_active = (active_states != _DEAD) & (offsets + 1 < ends[active_idx])
            active_idx = active_idx[is_active]
            offsets = offsets[is_active] + 1
            active_states = active_states[is_active]
        accepted = np.flatnonzero(self._verdicts[states, 1] >= 0)
        distances, terms = self._verdicts[states[accepted]].T
        return Matches(starts[accepted], ends[accepted], terms, distances)

    def _tail_of(self, stem_node: int, max_edits: int) -> int:
        if stem_node not in self._tails:
            wildcard_node = len(self._children)
            self._children.append({})
            self._tails[stem_node] = self._tails[wildcard_node] = wildcard_node
            self._allowance[wildcard_node] = max_edits
        return self._tails[stem_node]

    def _words(self, codepoints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        char_classes = self._kind_of[codepoints]
        unseen_idx = np.flatnonzero(char_classes == _UNSEEN)
        for codepoint in np.unique(codepoints[unseen_idx]):
            is_letter = unicodedata.category(chr(codepoint))[0] in "LMN"
            self._kind_of[codepoint] = (
                _LETTER
                if is_letter
                else _SIGN if chr(codepoint) in LOOKALIKES else _SEPARATOR
            )
            self._letter_of[codepoint] = self._letters.get(
                _fold_char(chr(codepoint)), 0
            )
        char_classes[unseen_idx] = self._kind_of[codepoints[unseen_idx]]
        in_word = char_classes == _LETTER
        in_word[1:-1] |= (char_classes[1:-1] == _SIGN) & in_word[:-2] & in_word[2:]
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
        return boundaries[::2], boundaries[1::2]

    def _forget(self) -> None:
        self._states, self._numbers = [], {}
        self._table, self._verdicts = np.full(
            (2, len(self._letters) + 1), -1, np.int32
        ), np.full((2, 2), -1)
        self._state_of([])
        self._state_of([((0, 0), 0)])

    def _advance(self, states: np.ndarray, letters: np.ndarray) -> np.ndarray:
        cells = states.astype(np.int64) * self._table.shape[1] + letters
        next_states = self._table.take(cells)
        cache_misses = np.flatnonzero(next_states < 0)
        for cell in np.unique(cells[cache_misses]).tolist():
            state, letter = divmod(cell, self._table.shape[1])
            next_state = self._state_of(self._moves(state, letter))
            self._table[state, letter] = next_state
        next_states[cache_misses] = self._table.take(cells[cache_misses])
        return next_states

    def _moves(self, state: int, letter: int) -> list[tuple[_NfaState, int]]:
        transitions = []
        for (node, pending), edits in self._states[state]:
            children = self._children[node]
            if pending:
                transitions += [((node, 0), edits)] if letter == pending else []
                continue
            if letter in children:
                transitions.append(((children[letter], 0), edits))
            if node in self._tails:
                transitions.append(((self._tails[node], 0), edits))
            if edits < self._allowance[node]:
                transitions += [
                    ((next_node, 0), edits + 1)
                    for next_node in (node, *children.values())
                ]
                transpositions = (
                    (self._children[child].get(letter), first)
                    for first, child in children.items()
                )
                transitions += [
                    (nfa_state, edits + 1)
                    for nfa_state in transpositions
                    if nfa_state[0]
                ]
        return transitions

    def _state_of(self, transitions: list[tuple[_NfaState, int]]) -> int:
        """Get or create the DFA state ID for the epsilon closure (deletions) of these transitions."""
        min_edits: dict[_NfaState, int] = {}
        while transitions:
            (node, pending), edits = transitions.pop()
            if edits < min_edits.get((node, pending), self._allowance[node] + 1):
                min_edits[node, pending] = edits
                if not pending and edits < self._allowance[node]:
                    transitions += [
                        ((child, 0), edits + 1)
                        for child in self._children[node].values()
                    ]
        state = tuple(sorted(min_edits.items()))
        if state not in self._numbers:
            if len(self._states) == len(self._table):
                self._table = np.vstack([self._table, np.full_like(self._table, -1)])
                self._verdicts = np.vstack(
                    [self._verdicts, np.full_like(self._verdicts, -1)]
                )
            terminals = (
                (edits, *self._ending[n])
                for (n, pending), edits in state
                if n in self._ending and not pending
            )
            matches = (
                (edits, term_idx)
                for edits, term_idx, max_edits in terminals
                if edits <= max_edits
            )
            self._verdicts[len(self._states)] = min(matches, default=(-1, -1))
            self._numbers[state] = len(self._states)
            self._states.append(state)
        return self._numbers[state]


def _fold_char(char: str) -> str:
    return LOOKALIKES.get(char) or char.casefold()
