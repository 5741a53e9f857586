"""Vectorized byte-pair encoding (BPE) using speculative tokenization and verification.

A token sequence is a word's encoding if and only if every adjacent pair, encoded on its own, yields
the same two tokens (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). A cheap
greedy tokenization can therefore be verified pair by pair, and only words that fail need merging.

A block of words is stored as *slots*, one per byte: the token id at a token's first byte, else -1.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

from tidewatch.llm.arrays import sizes_to_bounds, run_bounds, concat_ranges
from tidewatch.llm.vocabulary import SYMBOL_BITS, Trie

NO_MERGE_RANK = 2**30
# Words up to this size are merged in lockstep, one merge per iteration. That is quadratic, so
# longer words iterate over the merge list instead, applying each rule at all positions at once.
LOCKSTEP_BYTES = 64
# Words longer than this are encoded one window at a time.
WINDOW_BYTES = 2**20


class MergeTable:
    """BPE merge rules, given as rows of `(left, right, merged)` token ids in rank order."""

    def __init__(self, rules: np.ndarray, alphabet: np.ndarray) -> None:
        self._left, self._right, self._merged = rules.T.astype(np.int64)
        self._pairs = pd.Index(self._left << SYMBOL_BITS | self._right)
        ranks = np.arange(len(rules))
        self._born = np.full(max(rules.max(), alphabet.max()) + 1, -1)
        self._born[self._merged] = ranks
        max_input_ranks = np.maximum(self._born[self._left], self._born[self._right])
        if (self._born[self._merged] != ranks).any() or (
            max_input_ranks >= ranks
        ).any():
            raise ValueError(
                "Each token must come from one merge of tokens made before it."
            )

        # Skip unreachable tokens: if a token's own bytes do not encode to it, no encoding uses it.
        token_symbols = {token: (token,) for token in alphabet.tolist()}
        for left, right, merged in rules[
            self.compatible(self._left, self._right, ranks)
        ].tolist():
            if left in token_symbols and right in token_symbols:
                token_symbols[merged] = token_symbols[left] + token_symbols[right]
        self._trie = Trie((symbols, token) for token, symbols in token_symbols.items())
        self._sizes = np.zeros(len(self._born), np.int64)
        self._sizes[list(token_symbols)] = [
            len(symbols) for symbols in token_symbols.values()
        ]

    def encode(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Encode non-empty words, given as single-byte tokens, and return their slots.

        Working memory scales with the number of symbols, except that a lone long word is windowed.
        """
        if len(symbols) > WINDOW_BYTES and len(bounds) == 2:
            return self._encode_by_windows(symbols)
        return self._encode_at_once(symbols, bounds)

    def _encode_at_once(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        slots = self.propose(symbols, bounds)
        failed_words = self.failing(slots, bounds)
        starts = bounds[failed_words]
        sizes = np.diff(bounds)[failed_words]
        is_short = sizes <= LOCKSTEP_BYTES
        positions = concat_ranges(starts[is_short], sizes[is_short])
        slots[positions] = self._merge_in_lockstep(symbols[positions], sizes[is_short])
        if not is_short.all():
            positions = concat_ranges(starts[~is_short], sizes[~is_short])
            slots[positions] = self._merge_rule_by_rule(
                symbols[positions], sizes[~is_short]
            )
        return slots

    def _encode_by_windows(self, symbols: np.ndarray) -> np.ndarray:
        """Encode one long word in windows, each overlapping the last tokens of the encoded prefix.

        If a window's first token is incompatible with the preceding one, retry with more overlap.
        """
        slots = np.empty_like(symbols)
        encoded_end = 0
        overlap = LOCKSTEP_BYTES

        def find_token_start(position: int) -> int:
            return next((i for i in range(position, 0, -1) if slots[i] >= 0), 0)

        while encoded_end < len(symbols):
            start = find_token_start(encoded_end - overlap)
            end = min(encoded_end + WINDOW_BYTES, len(symbols))
            window = self._encode_at_once(
                symbols[start:end], np.array([0, end - start])
            )
            prev_token = slots[[find_token_start(start - 1)]]
            if (
                start == 0
                or self.compatible(
                    prev_token, window[:1], np.array([NO_MERGE_RANK])
                ).all()
            ):
                slots[start:end], encoded_end, overlap = window, end, LOCKSTEP_BYTES
            else:
                overlap *= 2
        return slots

    def propose(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return candidate slots using greedy left-to-right longest-match tokenization.

        Long words are split into chunks, which are all tokenized at once.
        """
        chunk_counts = -(-np.diff(bounds) // LOCKSTEP_BYTES)
        chunk_offsets = LOCKSTEP_BYTES * concat_ranges(
            np.zeros_like(chunk_counts), chunk_counts
        )
        bounds = np.append(
            np.repeat(bounds[:-1], chunk_counts) + chunk_offsets, bounds[-1]
        )
        remaining_bytes = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(
            len(symbols)
        )
        longest_match = symbols.copy()
        positions = np.flatnonzero(remaining_bytes > 1)
        states = self._trie.step(np.zeros_like(positions), symbols[positions])
        depth = 1
        while len(positions):
            states = self._trie.step(states, symbols[positions + depth])
            depth = depth + 1
            tokens = self._trie.values[states]
            matched = np.flatnonzero(tokens >= 0)
            longest_match[positions[matched]] = tokens[matched]
            active = np.flatnonzero(
                (states >= 0) & (remaining_bytes[positions] > depth)
            )
            positions = positions[active]
            states = states[active]

        slots = np.full_like(symbols, -1)
        positions = bounds[:-1]
        while len(positions):
            slots[positions] = longest_match[positions]
            sizes = self._sizes[longest_match[positions]]
            positions = (positions + sizes)[sizes < remaining_bytes[positions]]
        return slots

    def failing(self, slots: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the indices of words that contain an incompatible pair of adjacent tokens."""
        positions = np.flatnonzero(slots >= 0)
        word_indices = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[positions]
        pair_starts = np.flatnonzero(word_indices[:-1] == word_indices[1:])
        tokens = slots[positions].astype(np.int64)
        codes, unique_pairs = pd.factorize(
            tokens[pair_starts] << SYMBOL_BITS | tokens[pair_starts + 1]
        )
        is_compatible = self.compatible(
            *np.divmod(unique_pairs, 2**SYMBOL_BITS),
            np.full(len(unique_pairs), NO_MERGE_RANK),
        )
        return np.flatnonzero(
            np.bincount(word_indices[pair_starts[~is_compatible[codes]]])
        )

    def compatible(
        self, left: np.ndarray, right: np.ndarray, until: np.ndarray
    ) -> np.ndarray:
        """Check, for each token pair, that no merge ranked below `until` would cross its boundary.

        The merges that built the two tokens are undone in reverse order. No pair exposed at the
        boundary may have a merge that applies before the merge that consumed one of its tokens.
        """
        is_compatible = np.ones(len(left), bool)
        pair_indices = np.arange(len(left))
        while len(pair_indices):
            crosses_boundary = self._ranks(left, right) < until
            is_compatible[pair_indices[crosses_boundary]] = False
            last_rank = np.maximum(self._born[left], self._born[right])
            active = np.flatnonzero(~crosses_boundary & (last_rank >= 0))
            pair_indices = pair_indices[active]
            left = left[active]
            right = right[active]
            last_rank = last_rank[active]
            # Equal ranks merge leftmost first, so a boundary merge wins a tie with the right token's.
            split_right = self._born[right] == last_rank
            until = last_rank + split_right
            left = np.where(split_right, left, self._right[last_rank])
            right = np.where(split_right, self._left[last_rank], right)
        return is_compatible

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left.astype(np.int64) << SYMBOL_BITS | right)
        return np.where(ranks < 0, NO_MERGE_RANK, ranks)

    def _merge_in_lockstep(self, slots: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Repeatedly apply the lowest-ranked merge in every word, until no merges remain."""
        # One entry per token: its merge rank with the next token (high bits) and its slot (low bits).
        ranks = self._ranks(slots, np.roll(slots, -1))
        ranks[sizes_to_bounds(sizes)[1:] - 1] = NO_MERGE_RANK
        entries = ranks << 32 | np.arange(len(slots))
        while len(sizes):
            bounds = sizes_to_bounds(sizes)
            min_entries = np.minimum.reduceat(entries, bounds[:-1])
            has_merge = min_entries >> 32 < NO_MERGE_RANK
            merge_indices = np.flatnonzero(entries == np.repeat(min_entries, sizes))[
                has_merge
            ]
            prev_pos, left_pos, right_pos, next_pos = (
                entries.take(merge_indices + offset, mode="clip") & 0xFFFFFFFF
                for offset in (-1, 0, 1, 2)
            )
            slots[left_pos], slots[right_pos] = (
                self._merged[min_entries[has_merge] >> 32],
                -1,
            )

            has_neighbour = merge_indices + 2 < bounds[1:][has_merge]
            entries[merge_indices] = (
                np.where(
                    has_neighbour,
                    self._ranks(slots[left_pos], slots[next_pos]),
                    NO_MERGE_RANK,
                )
                << 32
                | left_pos
            )
            has_neighbour = merge_indices > bounds[:-1][has_merge]
            entries[merge_indices[has_neighbour] - 1] = (
                self._ranks(slots[prev_pos], slots[left_pos]) << 32 | prev_pos
            )[has_neighbour]

            keep_mask = np.repeat(has_merge, sizes)
            keep_mask[merge_indices + 1] = False
            entries, sizes = entries[keep_mask], sizes[has_merge] - 1
        return slots

    def _merge_rule_by_rule(self, symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Apply the merge rules in rank order, checking only the positions of each one's rarer token."""
        ends = sizes_to_bounds(sizes)[1:]
        # Insert an empty slot after each word to prevent merges across words.
        slots = np.insert(symbols, ends, -1)
        order = np.argsort(slots, kind="stable")
        runs = run_bounds(slots[order])
        positions = dict(
            zip(slots[order[runs[:-1]]].tolist(), np.split(order, runs[1:-1]))
        )
        for left, right, merged in zip(
            *map(memoryview, (self._left, self._right, self._merged))
        ):
            if left not in positions or right not in positions:
                continue
            left_size = self._sizes[left]
            rarer_token = min(left, right, key=lambda token: len(positions[token]))
            positions[rarer_token] = positions[rarer_token][
                slots[positions[rarer_token]] == rarer_token
            ]
            if rarer_token == left:
                matches = positions[left][slots[positions[left] + left_size] == right]
            else:
                matches = (
                    positions[right][slots[positions[right] - left_size] == left]
                    - left_size
                )
            if left == right:
                # Matches overlap in a run of identical tokens, so merge every other one from the left.
                run_lengths = np.diff(
                    run_bounds(matches - left_size * np.arange(len(matches)))
                )
                matches = matches[
                    concat_ranges(np.zeros_like(run_lengths), run_lengths) % 2 == 0
                ]
            if len(matches):
                slots[matches], slots[matches + left_size], positions[merged] = (
                    merged,
                    -1,
                    matches,
                )
        return np.delete(slots, ends + np.arange(len(ends)))
