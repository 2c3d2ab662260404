"""A deterministic automaton that accepts exactly the token sequences that BPE can produce.

The construction follows Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA"
(2024). It starts from one state with a self-loop per alphabet symbol. Each merge of ``left`` and
``right``, in priority order, then splices in a gadget:

- every path ``left, right`` gets a shortcut arc, labelled with the merged token;
- the arcs labelled ``left`` are redirected to a new copy of their target without the arc ``right``.

All arcs with the same label share a target state, and each state has nearly every arc, so the
tables store each label's target and each state's missing arcs. A shortcut is missing wherever its
``left`` was. Labels are numbered so a removed arc and its later shortcuts form a contiguous range.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Mapping, Sequence

import numpy as np

# Word terminator. This byte never occurs in valid UTF-8.
WORD_END = b"\xff"

_NONE = -1
_START_STATE = 0
# At or below this many words, a vectorised step isn't worth its fixed overhead.
_SMALL_BATCH_WORDS = 32

Merge = tuple[int, int, int]


class MergeAutomaton:
    """A BPE DFA built from an alphabet (token ID to bytes) and (left, right, merged) ID triples.

    If the vocabulary has separate end-of-word symbols, their bytes end in ``WORD_END``. Each merge
    must create a new token from alphabet symbols or earlier merges, as trained merge lists do.
    ``labels`` holds the tokens that have arcs: all except those made unreachable by earlier merges.
    """

    def __init__(self, alphabet: Mapping[int, bytes], merges: Sequence[Merge]) -> None:
        vocab = dict(alphabet)
        for left, right, merged in merges:
            if merged in vocab or left not in vocab or right not in vocab:
                raise ValueError(
                    f"the merge into token {merged} is repeated or comes too early"
                )
            vocab[merged] = vocab[left] + vocab[right]
        # Tables indexed by label have an extra sentinel slot at the end for _NONE.
        size = max(vocab) + 2
        self._reads_word_end = any(len(symbol) > 1 for symbol in alphabet.values())

        column, width = _assign_label_columns(list(alphabet), merges, size)
        self.labels, target, state_gaps = _splice_gadgets(
            list(alphabet), merges, column, width
        )
        self._trie = _LabelTrie({label: vocab[label] for label in self.labels}, size)
        self._column = np.array(column)
        self._target_row = np.array(target) * size
        self._gaps = np.concatenate(
            [
                np.array(state_gaps[state], np.int64) + state * size
                for state in sorted(set(target))
            ]
        )

    def follows(self, prev_labels: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return whether each label can follow its previous label, where -1 is the start state."""
        flat_idx = self._target_row[prev_labels] + self._column[labels]
        order = np.argsort(flat_idx)
        has_arc = np.empty(len(flat_idx), bool)
        has_arc[order] = np.searchsorted(self._gaps, flat_idx[order], "right") % 2 == 0
        return has_arc

    def encode(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokenise words, returning the concatenated token IDs and each word's end offset in them.

        ``words`` holds the bytes of non-empty words, each terminated by ``WORD_END``. All words
        advance in lockstep, trying the longest match first and backtracking on failure. Only one
        path reaches any position, so none is expanded twice and runtime is linear in word length.
        """
        length = self._trie.length
        fallback = self._trie.shorter
        terminators = np.flatnonzero(words == ord(WORD_END))
        starts = np.r_[0, terminators + 1][:-1]
        ends = terminators + self._reads_word_end
        position, end = starts.copy(), ends
        label_by_end = np.full(len(words) + 1, _NONE, np.int32)
        label = self._trie.longest(words, position)
        while len(position) > _SMALL_BATCH_WORDS:
            backtracking = np.flatnonzero(label == _NONE)
            while len(backtracking):
                prev_labels = label_by_end[position[backtracking]]
                label_by_end[position[backtracking]] = _NONE
                position[backtracking] -= length[prev_labels]
                label[backtracking] = fallback[prev_labels]
                backtracking = backtracking[label[backtracking] == _NONE]

            advanced = np.flatnonzero(self.follows(label_by_end[position], label))
            position[advanced] += length[label[advanced]]
            label_by_end[position[advanced]] = label[advanced]
            label = fallback[label]
            advanced = advanced[position[advanced] < end[advanced]]
            label[advanced] = self._trie.longest(words, position[advanced])
            active = np.flatnonzero(position < end)
            position = position[active]
            end = end[active]
            label = label[active]
        for word_idx in np.searchsorted(ends, end):
            start, stop = starts[word_idx], ends[word_idx]
            longest_matches = self._trie.longest(words, np.arange(start, stop))
            label_by_end[start + 1 : stop + 1] = self._walk_alone(
                longest_matches.tolist()
            )[1:]
        token_ends = np.flatnonzero(label_by_end != _NONE)
        return label_by_end[token_ends], np.searchsorted(
            token_ends, terminators + 1, "right"
        )

    def _walk_alone(self, candidates: list[int]) -> list[int]:
        """Run a scalar ``encode`` search on one word, given the longest match at each position."""
        tables = (
            self._trie.length,
            self._trie.shorter,
            self._target_row,
            self._column,
            self._gaps,
        )
        length, fallback, target_row, column, gaps = map(memoryview, tables)
        position = 0
        label_by_end = [_NONE] * (len(candidates) + 1)
        while position < len(candidates):
            prev_label = label_by_end[position]
            label = candidates[position]
            candidates[position] = fallback[label]
            if label == _NONE:
                label_by_end[position] = _NONE
                position -= length[prev_label]
            elif bisect_right(gaps, target_row[prev_label] + column[label]) % 2 == 0:
                position += length[label]
                label_by_end[position] = label
        return label_by_end


class _LabelTrie:
    """A byte trie, stored as transition tables, for finding the labels that match at a position.

    A node's children are numbered consecutively, and nodes with the same child bytes share a row.
    """

    def __init__(self, vocab: Mapping[int, bytes], size: int) -> None:
        token_ids = {
            s: label for label, s in vocab.items() if not s.startswith(WORD_END)
        }
        prefixes = sorted({s[:n] for s in token_ids for n in range(len(s) + 1)})
        node_ids = {
            prefix: node for node, prefix in enumerate(sorted(prefixes, key=len))
        }
        children = [b""] * len(node_ids)
        first_child = [0] * len(node_ids)
        best = [_NONE]
        self.length = np.zeros(size, np.int64)
        self.shorter = np.full(size, _NONE)
        for prefix, node in list(node_ids.items())[1:]:
            parent = node_ids[prefix[:-1]]
            first_child[parent] = first_child[parent] or node
            children[parent] += prefix[-1:]
            best.append(token_ids.get(prefix, best[parent]))
            if prefix in token_ids:
                self.length[best[node]], self.shorter[best[node]] = (
                    len(prefix),
                    best[parent],
                )

        row_ids = {symbols: row for row, symbols in enumerate(dict.fromkeys(children))}
        child_rank = np.full((len(row_ids), 256), _NONE, np.int16)
        for symbols, row in row_ids.items():
            child_rank[row, list(symbols)] = range(len(symbols))
        self._child_rank = child_rank.ravel()
        self._row = np.array([256 * row_ids[symbols] for symbols in children])
        self._first_child = np.array(first_child)
        self._best = np.array(best)

    def longest(self, text: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Return the longest matching label starting at each position, or -1 if none matches."""
        last_node = np.zeros(len(position), np.int64)
        query_idx = np.arange(len(position))
        node = last_node
        while len(query_idx):
            rank = self._child_rank[self._row[node] + text.take(position, mode="clip")]
            active = np.flatnonzero(rank != _NONE)
            query_idx = query_idx[active]
            position = position[active] + 1
            last_node[query_idx] = node = self._first_child[node[active]] + rank[active]
        return self._best[last_node]


def _assign_label_columns(
    alphabet: list[int], merges: Sequence[Merge], size: int
) -> tuple[list[int], list[int]]:
    """Return each label's column and the width of the range covering it and its shortcuts.

    Each label is followed by its shortcuts in reverse merge order, so at any point in the
    construction its pending shortcuts come directly after it.
    """
    width = [1] * size
    for left, _, merged in reversed(merges):
        width[left] += width[merged]
    column, offset = [0] * size, 0
    for symbol in alphabet:
        column[symbol], offset = offset, offset + width[symbol]
    remaining_width = width.copy()
    for left, _, merged in merges:
        remaining_width[left] -= width[merged]
        column[merged] = column[left] + remaining_width[left]
    return column, width


def _splice_gadgets(
    alphabet: list[int], merges: Sequence[Merge], column: list[int], width: list[int]
) -> tuple[set[int], list[int], list[list[int]]]:
    """Return the labels, their target states and each state's sorted missing-column bounds."""
    labels = set(alphabet)
    state_gaps: list[list[int]] = [[]]
    target = [_START_STATE] * len(column)
    remaining_width = width.copy()
    for left, right, merged in merges:
        # If left == right, the range still includes the new token, since runs merge left to right.
        removed_range = column[right], column[right] + remaining_width[right]
        remaining_width[left] -= width[merged]
        left_gaps = state_gaps[target[left]]
        if {left, right} <= labels and bisect_right(left_gaps, column[right]) % 2 == 0:
            labels.add(merged)
            target[merged] = target[right]
            target[left] = len(state_gaps)
            state_gaps.append(_merge_interval(left_gaps, *removed_range))
    return labels, target, state_gaps


def _merge_interval(bounds: list[int], start: int, end: int) -> list[int]:
    """Return the sorted bounds of disjoint intervals after merging in ``[start, end)``."""
    lo = bisect_left(bounds, start)
    hi = bisect_right(bounds, end)
    new_bounds = [bound for bound, index in ((start, lo), (end, hi)) if index % 2 == 0]
    return bounds[:lo] + new_bounds + bounds[hi:]
