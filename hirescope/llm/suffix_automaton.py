"""A word-level suffix automaton that tracks the first document containing each word sequence."""

from __future__ import annotations

from collections.abc import Hashable, Iterable


class SuffixAutomaton:
    """Recognises every substring of the passages added to it (Blumer et al., 1985).

    Passages must be added in document id order. All sequences in a state share the same end
    positions, so the document that creates a state is the first to contain any of them.
    """

    def __init__(self):
        self.moves = [{}]
        self.links = [-1]
        self.lengths = [0]
        self.first_docs = [None]

    def add(self, words: Iterable[Hashable], doc_id: int) -> None:
        transitions = self.moves
        links = self.links
        last = 0
        for word in words:
            if word in transitions[last]:
                last = self._step_exactly(last, word)
                continue
            state = last
            last = self._new_state({}, 0, self.lengths[last] + 1, doc_id)
            while state >= 0 and word not in transitions[state]:
                transitions[state][word] = last
                state = links[state]
            if state >= 0:
                links[last] = self._step_exactly(state, word)

    def matching_statistics(self, words: Iterable[Hashable], doc_id: int) -> list[int]:
        """Return the length of the longest match ending at each word, in documents before `doc_id`."""
        transitions = self.moves
        links = self.links
        lengths = self.lengths
        first_docs = self.first_docs
        state, length, match_lengths = 0, 0, []
        for word in words:
            while True:
                target = transitions[state].get(word)
                if target and first_docs[target] < doc_id:
                    state, length = target, length + 1
                    break
                if not state:
                    break
                state = links[state]
                length = lengths[state]
            match_lengths.append(length)
        return match_lengths

    def _step_exactly(self, state: int, word: Hashable) -> int:
        """Return the state whose longest sequence is that of `state` plus `word`, cloning if needed."""
        target = self.moves[state][word]
        length = self.lengths[state] + 1
        if self.lengths[target] == length:
            return target
        clone = self._new_state(
            self.moves[target].copy(),
            self.links[target],
            length,
            self.first_docs[target],
        )
        self.links[target] = clone
        while state >= 0 and self.moves[state][word] == target:
            self.moves[state][word] = clone
            state = self.links[state]
        return clone

    def _new_state(
        self, transitions: dict, suffix_link: int, length: int, doc_id: int
    ) -> int:
        self.moves.append(transitions)
        self.links.append(suffix_link)
        self.lengths.append(length)
        self.first_docs.append(doc_id)
        return len(self.links) - 1
