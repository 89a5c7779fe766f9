"""A lexicon trie intersected with Levenshtein automata, compiled to one transition table.

The table accepts every word within one edit of a lexicon term. All words of many texts run
through it together, one character at a time.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np

#: Character classes: 0 ends words, 1 is any word character that no term holds.
OUTSIDE, OTHER = 0, 1
NO_MATCH = -1


@dataclass(frozen=True)
class Term:
    """A word, or the stem that words begin with. ``weights`` are the chances that a text with it is
    toxic: as written, and with one misspelt letter. ``ordinary`` are words that only look misspelt.
    A text must use the term ``uses`` times for it to count."""

    text: str
    stem: bool = False
    weights: tuple[float, float] = (1.0, 1.0)
    ordinary: frozenset[str] = frozenset()
    uses: int = 1


@cache
def character_classes(alphabet: str) -> np.ndarray:
    """The class of every code point; capitals have the class of their small letter."""
    known = {c: i + 2 for i, c in enumerate(alphabet)}
    table = np.zeros(0x110000, np.uint8)
    for code in range(0x30000):
        if (c := chr(code)).isalnum():
            table[code] = known.get(c.lower(), OTHER)
    return table


@dataclass(frozen=True)
class Automaton:
    """``step[state, class]`` is the next state, 0 means that no term can match any more.

    ``ends`` and ``begins`` hold 2 * term + edits for states in which a whole word, or the stem at
    the beginning of a word, matches, else -1.
    """

    alphabet: str
    step: np.ndarray
    ends: np.ndarray
    begins: np.ndarray

    @classmethod
    def compile(cls, terms: tuple[Term, ...], shortest_misspelt: int = 5) -> Automaton:
        alphabet = "".join(sorted({c for t in terms for c in t.text}))
        children: list[dict[str, int]] = [{}]
        term_at: dict[int, int] = {}
        longest_below = [0]
        for number, term in enumerate(terms):
            node = 0
            longest_below[0] = max(longest_below[0], len(term.text))
            for c in term.text:
                if c not in children[node]:
                    children[node][c] = len(children)
                    children.append({})
                    longest_below.append(0)
                node = children[node][c]
                longest_below[node] = max(longest_below[node], len(term.text))
            term_at[node] = number

        def closed(states: set[tuple[int, int]]) -> frozenset[tuple[int, int]]:
            """Add what a left-out letter leads to, and drop what short terms don't allow."""
            more = {(child, 1) for node, edits in states if not edits for child in children[node].values()}
            return frozenset(s for s in states | more if not s[1] or longest_below[s[0]] >= shortest_misspelt)

        def after(states: frozenset[tuple[int, int]], c: str) -> frozenset[tuple[int, int]]:
            out = {(children[node][c], edits) for node, edits in states if c in children[node]}
            for node, edits in states:
                if not edits:  # another letter instead, or one too many
                    out |= {(child, 1) for child in children[node].values()} | {(node, 1)}
            exact = {node for node, edits in out if not edits}
            return closed({s for s in out if not s[1] or s[0] not in exact})

        start = closed({(0, 0)})
        numbers = {frozenset(): 0, start: 1}
        queue, step = [start], [[0] * (len(alphabet) + 2)]
        for states in queue:
            row = [0]
            for c in ["", *alphabet]:
                new = after(states, c)
                if new not in numbers:
                    numbers[new] = len(numbers)
                    queue.append(new)
                row.append(numbers[new])
            step.append(row)
        best = lambda states, stem: min(
            ((edits, term_at[node]) for node, edits in states if node in term_at and terms[term_at[node]].stem == stem
             and (not edits or len(terms[term_at[node]].text) >= shortest_misspelt)), default=None)
        code = lambda found: NO_MATCH if found is None else 2 * found[1] + found[0]
        ordered = sorted(numbers, key=numbers.get)
        return cls(alphabet, np.array(step, np.int32), np.array([code(best(s, False)) for s in ordered]), np.array([code(best(s, True)) for s in ordered]))

    def run(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All matches in order: the text's number, the word's place in it, and 2 * term + edits."""
        offsets = np.cumsum([0, *(len(t) + 1 for t in texts)])
        codes = np.frombuffer(("\n".join(texts) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
        classes = character_classes(self.alphabet)[codes]
        inside = classes != OUTSIDE
        words = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
        found = np.full(len(words), NO_MATCH)
        active, states, at = np.arange(len(words)), np.ones(len(words), np.int32), words.copy()
        while len(active):
            now = classes[at]
            ended = now == OUTSIDE
            self._keep_closest(found, active[ended], self.ends[states[ended]])
            states = self.step[states, now]
            going = ~ended & (states != 0)
            active, states, at = active[going], states[going], at[going] + 1
            self._keep_closest(found, active, self.begins[states])
        hits = np.flatnonzero(found != NO_MATCH)
        owner = np.searchsorted(offsets, words[hits], side="right") - 1
        return owner, words[hits] - offsets[owner], found[hits]

    @staticmethod
    def _keep_closest(found: np.ndarray, words: np.ndarray, codes: np.ndarray) -> None:
        """An exact match replaces a misspelt one, and any match replaces none."""
        better = (codes != NO_MATCH) & ((found[words] == NO_MATCH) | (found[words] % 2 > codes % 2))
        found[words[better]] = codes[better]
