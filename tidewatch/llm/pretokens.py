"""Pre-tokenize texts into the words that a BPE tokenizer encodes independently.

The split is defined by the normalizer and pre-tokenizer in the tokenizer file. These cost far more
than encoding, so tokenizers that lowercase and drop whitespace get two fast paths: each distinct
whitespace-delimited chunk is split once, and chunks of common characters share one regex pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from tidewatch.llm.arrays import EncodedWords, to_list_array, split_words

# Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest to U+0100 onwards.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
UNPRINTABLE_BYTES = sorted(set(range(256)) - set(PRINTABLE_BYTES))
CODEPOINT_TO_BYTE = {byte: byte for byte in PRINTABLE_BYTES} | dict(
    enumerate(UNPRINTABLE_BYTES, 0x100)
)

# Config of a tokenizer that lowercases and drops whitespace, as serialized in the tokenizer file.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Matches anything except Latin, Cyrillic and common punctuation. Those characters are unchanged by
# NFC, and their case mapping and category are the same in every Unicode version.
UNCOMMON_CHAR_PATTERN = "[^!-~¡-ɏЀ-џ‐-‧]"


def spelled_bytes(spelling: str) -> bytes:
    """Decode a byte-level token or word to its raw bytes."""
    return spelling.translate(CODEPOINT_TO_BYTE).encode("latin-1")


class PreTokenizer:
    """Apply the tokenizer steps that precede BPE merges. Each added token is a separate word."""

    def __init__(self, tokenizer: Tokenizer, config: dict) -> None:
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        normalizers = (config["normalizer"] or {}).get("normalizers")
        splitters = config["pre_tokenizer"].get("pretokenizers")
        added_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        added_pattern = (
            "|".join(map(regex.escape, reversed(added_tokens))) or r"[^\s\S]"
        )
        self._added = regex.compile(f"({added_pattern})")
        self._uncommon = f"{UNCOMMON_CHAR_PATTERN}|{added_pattern}"
        added_tokens_lack_whitespace = all(
            content.split() == [content] for content in added_tokens
        )
        drops_whitespace = (normalizers, splitters) == (
            WORD_NORMALIZERS,
            WORD_SPLITTERS,
        )
        self._by_chunk = added_tokens_lack_whitespace and drops_whitespace

    def chunks(self, texts: pa.Array) -> EncodedWords:
        """Split texts into chunks that can be pre-tokenized independently."""
        if self._by_chunk:
            return split_words(texts)
        return EncodedWords(
            np.arange(len(texts)), texts.cast(pa.binary()), np.arange(len(texts) + 1)
        )

    def words(self, chunks: pa.BinaryArray) -> pa.ListArray:
        """Return the words of each chunk, as bytes."""
        strings = chunks.cast(pa.string())
        is_uncommon = np.ones(len(chunks), bool)
        if self._by_chunk:
            is_uncommon = np.array(pc.match_substring_regex(strings, self._uncommon))
        slow_path_words = [
            list(self._split(chunk))
            for chunk in strings.filter(is_uncommon).to_pylist()
        ]
        parts = [
            _split_common(strings.filter(~is_uncommon)),
            pa.array(slow_path_words, pa.list_(pa.binary())),
        ]
        positions = np.where(
            is_uncommon, len(parts[0]) + np.cumsum(is_uncommon), np.cumsum(~is_uncommon)
        )
        return pa.concat_arrays(parts).take(positions - 1)

    def _split(self, chunk: str) -> Iterator[bytes]:
        for index, part in enumerate(self._added.split(chunk)):
            if index % 2:
                yield part.encode()
            elif part:
                normalized = (
                    self._normalizer.normalize_str(part) if self._normalizer else part
                )
                for word, _ in self._splitter.pre_tokenize_str(normalized):
                    yield spelled_bytes(word)


def _split_common(chunks: pa.StringArray) -> pa.ListArray:
    """Split all chunks in one regex pass, using a trailing space to delimit each chunk."""
    text = pc.binary_join(to_list_array(chunks, np.array([0, len(chunks)])), " ")[
        0
    ].as_py()
    matches = pa.array(
        regex.findall(f" |{WORD_PATTERN}", f"{text.lower()} "), pa.string()
    )
    is_delimiter = pc.equal(matches, " ").to_numpy(zero_copy_only=False)
    ends = np.flatnonzero(is_delimiter)[: len(chunks)] - np.arange(len(chunks))
    return to_list_array(
        matches.filter(~is_delimiter).cast(pa.binary()), np.append(0, ends)
    )
