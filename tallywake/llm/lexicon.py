"""Fuzzy matching of words against a lexicon."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

STEM_MARKER = "*"
MAX_EDITS = 2

_ROOT = 0
_DEAD, _START = 0, 1


def allowed_edits(term: str) -> int:
    """Return the maximum edit distance for a term.

    Stems allow at most one edit. Very short terms allow none, as any edit gives another real word.
    """
    return min(
        1 if term.endswith(STEM_MARKER) else MAX_EDITS,
        (len(term.removesuffix(STEM_MARKER)) - 1) // 4,
    )


class LexiconAutomaton:
    """The intersection of a trie of terms with a Levenshtein automaton.

    A state is the set of trie nodes reachable from the input so far, each with its minimum edit
    distance. States and transitions are built lazily and cached, so matching costs one lookup per
    letter until the dead state is reached, regardless of lexicon size. The first letter must match
    exactly. A term ending in ``*`` is a prefix match: it matches any word that starts with the stem
    or an allowed misspelling of it.
    """

    def __init__(self, terms: Sequence[str]):
        self._children: list[dict[str, int]] = [{}]
        self._budget = [0]
        self._words: dict[int, tuple[int, int]] = {}
        self._stems: dict[int, tuple[int, int]] = {}
        for term_id, term in enumerate(terms):
            self._add(term_id, term)
        self._numbers: dict[frozenset, int] = {}
        self._states: list[tuple[frozenset, dict[str, int], tuple]] = []
        self._state([])
        self._state([(_ROOT, 0)])

    def matches(self, word: str) -> tuple[tuple[int, int], ...]:
        """Return the index and edit distance of every term that matches the word."""
        state = _START
        for letter in word:
            nodes, transitions, _ = self._states[state]
            if letter not in transitions:
                transitions[letter] = self._state(self._step(nodes, letter))
            if (state := transitions[letter]) == _DEAD:
                break
        return self._states[state][2]

    def _add(self, term_id: int, term: str) -> None:
        node = _ROOT
        for letter in term.removesuffix(STEM_MARKER):
            if letter not in self._children[node]:
                self._children[node][letter] = len(self._children)
                self._children.append({})
                self._budget.append(0)
            node = self._children[node][letter]
            self._budget[node] = max(self._budget[node], allowed_edits(term))
        if term.endswith(STEM_MARKER):
            self._stems[node] = term_id, allowed_edits(term)
        else:
            self._words[node] = term_id, allowed_edits(term)

    def _step(self, nodes: frozenset, letter: str) -> Iterable[tuple[int, int]]:
        for node, edits in nodes:
            if node < 0:
                yield node, edits
                continue
            yield node, edits + 1
            for expected, child in self._children[node].items():
                if expected == letter or node != _ROOT:
                    yield child, edits + (expected != letter)

    def _state(self, reachable: Iterable[tuple[int, int]]) -> int:
        """Get or create the state for the nodes' closure under deletions.

        Matched stems stay in the state as negated node ids.
        """
        min_edits, stack = {}, list(reachable)
        while stack:
            node, edits = stack.pop()
            if node < 0:
                min_edits[node] = min(edits, min_edits.get(node, edits))
            elif edits <= self._budget[node] and edits < min_edits.get(
                node, MAX_EDITS + 1
            ):
                min_edits[node] = edits
                if node in self._stems and edits <= self._stems[node][1]:
                    stack.append((-node, edits))
                if node != _ROOT:
                    stack += [
                        (child, edits + 1) for child in self._children[node].values()
                    ]
        nodes = frozenset(min_edits.items())
        if nodes not in self._numbers:
            self._numbers[nodes] = len(self._states)
            self._states.append((nodes, {}, tuple(sorted(self._accepted(nodes)))))
        return self._numbers[nodes]

    def _accepted(self, nodes: frozenset) -> Iterable[tuple[int, int]]:
        for node, edits in nodes:
            if node < 0:
                yield self._stems[-node][0], edits
            elif node in self._words and edits <= self._words[node][1]:
                yield self._words[node][0], edits
