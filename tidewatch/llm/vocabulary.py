"""Shared tokenizer helpers: vocabulary file lookup and a trie with vectorized traversal."""

from __future__ import annotations

import os
from collections.abc import Iterable, Sequence

import numpy as np
import pandas as pd

SYMBOL_BITS = 24


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file; `directory` defaults to `$TOKENIZER_DIR`."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


class Trie:
    """Maps sequences of small integers to values. State 0 is the root; -1 means no match."""

    def __init__(self, entries: Iterable[tuple[Sequence[int], int]]) -> None:
        edges: dict[int, int] = {}
        values: dict[int, int] = {}
        for symbols, value in entries:
            state = 0
            for symbol in symbols:
                state = edges.setdefault(state << SYMBOL_BITS | symbol, len(edges) + 1)
            values[state] = value
        # Position i of the index holds the edge leading into state i.
        self._edges = pd.Index(np.array([-1, *edges], np.int64))
        # The extra trailing slot is a sentinel for lookups of state -1.
        self.values = np.full(len(edges) + 2, -1, np.int32)
        self.values[list(values)] = list(values.values())

    def step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the next state for each (state, symbol) pair, or -1 if there is no transition."""
        return self._edges.get_indexer(states << SYMBOL_BITS | symbols)
