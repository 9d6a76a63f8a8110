"""Vectorized byte-pair encoding (BPE) using speculative tokenization and verification.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding
of its own bytes (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). A cheap greedy
tokenization can therefore be verified pair by pair, and only words with an invalid pair fall back
to iterative merging.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd

from hirescope.llm.arrays import parent_indices, concat_ranges, run_starts

_NO_MERGE_RANK = np.iinfo(np.int32).max


class Tokens(NamedTuple):
    """Token `ids` in text order, each with the index of the `word` it belongs to."""

    word: np.ndarray
    ids: np.ndarray

    def at(self, selector: np.ndarray) -> Tokens:
        return Tokens(self.word[selector], self.ids[selector])


class Merges:
    """A BPE merge table, built from the bytes of each token id and the id pairs in rank order."""

    def __init__(self, id_to_bytes: dict[int, bytes], pairs: Sequence[tuple[int, int]]):
        bytes_to_id = {
            token_bytes: token_id for token_id, token_bytes in id_to_bytes.items()
        }
        self.byte_ids = np.array([bytes_to_id[bytes([byte])] for byte in range(256)])
        self.results = np.array(
            [bytes_to_id[id_to_bytes[a] + id_to_bytes[b]] for a, b in pairs], np.int64
        )
        self.lefts, self.rights = np.array(pairs, np.int64).reshape(-1, 2).T
        self.pairs = pd.Index(self.lefts << 32 | self.rights)

        # Rank of the merge that produces each token, or -1 for single-byte base tokens.
        self.made_at = np.full(max(id_to_bytes) + 1, -1)
        self.made_at[self.results] = ranks = np.arange(len(pairs))
        max_input_ranks = np.maximum(
            self.made_at[self.lefts], self.made_at[self.rights]
        )
        if (self.made_at[self.results] != ranks).any() or (
            max_input_ranks >= ranks
        ).any():
            raise ValueError(
                "Every token must be made by one merge, out of earlier tokens"
            )

        # A token is reachable only if its own bytes encode to that single token.
        encoded_vocab = self.merge(*_concat_words(list(bytes_to_id)))
        reachable_ids = encoded_vocab.ids[
            np.bincount(encoded_vocab.word)[encoded_vocab.word] == 1
        ].tolist()
        self.edges, self.token_at = _build_trie(
            {id_to_bytes[token_id]: token_id for token_id in reachable_ids}
        )

    def encode(self, words: Sequence[bytes]) -> Tokens:
        data, word_idx = _concat_words(words)
        draft = self.propose(data, word_idx)
        pair_starts = np.flatnonzero(draft.word[1:] == draft.word[:-1])
        invalid_pairs = pair_starts[
            ~self.compatible(draft.ids[pair_starts], draft.ids[pair_starts + 1])
        ]
        failed = np.zeros(len(words), bool)
        failed[draft.word[invalid_pairs]] = True
        fallback_mask = failed[word_idx]
        return _concat_in_word_order(
            [
                draft.at(~failed[draft.word]),
                self.merge(data[fallback_mask], word_idx[fallback_mask]),
            ]
        )

    def propose(self, data: np.ndarray, word_idx: np.ndarray) -> Tokens:
        """Tokenize each word from left to right by greedy longest match."""
        longest_match = self.byte_ids[data]
        match_ends = np.arange(1, len(data) + 1)
        continues_word = np.concatenate(
            [[False], word_idx[1:] == word_idx[:-1], [False]]
        )
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        depth = 0
        while len(starts):
            nodes = self.edges.get_indexer(nodes << 8 | data[starts + depth]) + 1
            depth += 1
            matched = np.flatnonzero(self.token_at[nodes] >= 0)
            longest_match[starts[matched]] = self.token_at[nodes[matched]]
            match_ends[starts[matched]] = starts[matched] + depth
            active = np.flatnonzero((nodes > 0) & continues_word[starts + depth])
            starts, nodes = starts[active], nodes[active]

        is_token_start = np.zeros(len(data), bool)
        positions = run_starts(word_idx)
        while len(positions):
            is_token_start[positions] = True
            positions = match_ends[positions]
            positions = positions[continues_word[positions]]
        return Tokens(word_idx, longest_match).at(is_token_start)

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether the concatenated bytes of each token pair encode to exactly that pair.

        The merges that produced the two tokens are undone in reverse order. A pair is incompatible
        if, at any step, the subtokens on either side of the boundary would have merged before the
        merge that was just undone.
        """
        is_compatible = np.ones(len(left), bool)
        pair_idx = np.arange(len(left))
        rank_limit = np.full(len(left), _NO_MERGE_RANK)
        while len(pair_idx):
            merges_across = self._rank(left, right) < rank_limit
            is_compatible[pair_idx[merges_across]] = False
            latest_rank = np.maximum(self.made_at[left], self.made_at[right])
            active = np.flatnonzero(~merges_across & (latest_rank >= 0))
            pair_idx = pair_idx[active]
            left = left[active]
            right = right[active]
            latest_rank = latest_rank[active]
            # Merges of equal rank apply left to right, so the right one is undone first.
            undo_right = self.made_at[right] == latest_rank
            rank_limit = latest_rank + undo_right
            left = np.where(undo_right, left, self.rights[latest_rank])
            right = np.where(undo_right, self.lefts[latest_rank], right)
        return is_compatible

    def merge(self, data: np.ndarray, word_idx: np.ndarray) -> Tokens:
        """Run standard BPE: at each step, merge each word's lowest-rank pair from left to right."""
        ids = self.byte_ids[data]
        ranks = np.empty(len(ids), np.int64)
        stale = np.arange(len(ids))
        finished = [Tokens(word_idx[:0], ids[:0])]
        while len(ids):
            next_idx = np.minimum(stale + 1, len(ids) - 1)
            has_next = (next_idx > stale) & (word_idx[next_idx] == word_idx[stale])
            ranks[stale] = np.where(
                has_next, self._rank(ids[stale], ids[next_idx]), _NO_MERGE_RANK
            )
            word_starts = run_starts(word_idx)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, word_starts),
                np.diff(word_starts, append=len(ids)),
            )
            active = min_ranks < _NO_MERGE_RANK
            finished.append(Tokens(word_idx, ids).at(~active))

            # In a run such as "aaaa" the lowest-rank pairs overlap, so merge only every other one.
            merge_idx = np.flatnonzero(active & (ranks == min_ranks))
            run_lengths = np.diff(
                run_starts(merge_idx - np.arange(len(merge_idx))), append=len(merge_idx)
            )
            merge_idx = merge_idx[concat_ranges(0, run_lengths) % 2 == 0]
            ids[merge_idx] = self.results[ranks[merge_idx]]
            active[merge_idx + 1] = False
            ranks[merge_idx] = ranks[merge_idx - 1] = -1
            word_idx = word_idx[active]
            ids = ids[active]
            ranks = ranks[active]
            stale = np.flatnonzero(ranks < 0)
        return _concat_in_word_order(finished)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self.pairs.get_indexer(left << 32 | right)
        return np.where(ranks < 0, _NO_MERGE_RANK, ranks)


def _concat_words(words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    return np.frombuffer(b"".join(words), np.uint8), parent_indices(lengths)


def _concat_in_word_order(parts: Sequence[Tokens]) -> Tokens:
    tokens = Tokens(*map(np.concatenate, zip(*parts)))
    return tokens.at(np.argsort(tokens.word, kind="stable"))


def _build_trie(bytes_to_id: dict[bytes, int]) -> tuple[pd.Index, np.ndarray]:
    """Build a byte trie, returning its edges and each node's token id (-1 if non-terminal).

    Edge k is keyed by its parent node and byte, and leads to node k + 1.
    """
    edges, terminals = {}, {}
    for token_bytes, token_id in bytes_to_id.items():
        node = 0
        for byte in token_bytes:
            node = edges.setdefault(node << 8 | byte, len(edges) + 1)
        terminals[node] = token_id
    return pd.Index(list(edges)), np.array(
        [terminals.get(node, -1) for node in range(len(edges) + 1)]
    )
