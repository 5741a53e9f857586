"""Encode texts to BPE token ids and decode them again, without a shuffle.

Ids are stored as a binary column of little-endian unsigned 32-bit integers, the layout that
training data loaders memory-map. Within a block of texts, each distinct word is encoded once.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewatch.llm.arrays import (
    to_binary_array,
    to_list_array,
    iter_block_slices,
    get_byte_buffers,
)
from tidewatch.llm.documents import make_blockwise_udf, text_or_empty
from tidewatch.llm.merges import MergeTable
from tidewatch.llm.pretokens import CODEPOINT_TO_BYTE, PreTokenizer, spelled_bytes

ID_TYPE = np.dtype("<u4")
# Large blocks deduplicate more words; small ones keep the merge arrays in the CPU cache.
TEXT_BLOCK_BYTES = 8 * 2**20
WORD_BLOCK_BYTES = 2**18
ID_BLOCK_BYTES = 2**20

MODEL_OPTIONS = "dropout", "continuing_subword_prefix", "byte_fallback", "ignore_merges"
TOKEN_OPTIONS = "single_word", "lstrip", "rstrip", "normalized"


class BpeTokenizer:
    """A byte-level BPE tokenizer from a `tokenizers` JSON file, with optional end-of-word suffix.

    Produces the same ids as that library, without adding special tokens, truncating or padding.
    The file is read once on the driver; tasks receive lookup tables bounded by the vocabulary size.
    """

    def __init__(self, path: str) -> None:
        tokenizer = Tokenizer.from_file(path)
        settings = json.loads(tokenizer.to_str())
        _validate_settings(settings)
        model = settings["model"]
        vocab = settings["model"]["vocab"]

        alphabet = [
            chr(codepoint)
            for codepoint in sorted(CODEPOINT_TO_BYTE, key=CODEPOINT_TO_BYTE.get)
        ]
        self._inner = np.array([vocab[char] for char in alphabet], np.int32)
        word_suffix = model["end_of_word_suffix"] or ""
        self._final = np.array(
            [vocab[char + word_suffix] for char in alphabet], np.int32
        )
        merge_rules = [(vocab[a], vocab[b], vocab[a + b]) for a, b in model["merges"]]
        self._merges = MergeTable(
            np.array(merge_rules), np.union1d(self._inner, self._final)
        )
        self._pretokenizer = PreTokenizer(tokenizer, settings)
        self._added = {
            token["content"].encode(): token["id"] for token in settings["added_tokens"]
        }

        # Without a decoder, tokens are output as their vocabulary strings, separated by spaces.
        to_bytes, self._gap = (
            (spelled_bytes, b"") if settings["decoder"] else (str.encode, b" ")
        )
        id_to_bytes = {token_id: to_bytes(token) for token, token_id in vocab.items()}
        id_to_bytes |= {token_id: content for content, token_id in self._added.items()}
        self._spellings = pa.array(
            [id_to_bytes[token_id] for token_id in range(len(id_to_bytes))]
        )

    def encode_block(self, texts: pa.Array) -> pa.BinaryArray:
        """Return the packed token ids of each text."""
        codes, chunks, bounds = self._pretokenizer.chunks(texts)
        words = self._pretokenizer.words(chunks)
        encoded = words.flatten().dictionary_encode()
        blocks = iter_block_slices(
            pc.binary_length(encoded.dictionary).to_numpy(), WORD_BLOCK_BYTES
        )
        ids_by_distinct_word = [
            self._encode_words(encoded.dictionary[block]) for block in blocks
        ]
        ids_by_word = (
            pa.chunked_array(ids_by_distinct_word, pa.binary())
            .combine_chunks()
            .take(encoded.indices)
        )
        ids_by_chunk = _concat_groups(ids_by_word, words.offsets.to_numpy())
        return _concat_groups(ids_by_chunk.take(codes), bounds)

    def decode_block(self, packed_ids: pa.Array) -> pa.BinaryArray:
        """Decode each row of packed token ids to bytes."""
        data, bounds = get_byte_buffers(packed_ids)
        if (bounds % ID_TYPE.itemsize).any():
            raise ValueError("Token ids take four bytes each.")
        ids = data.view(ID_TYPE)
        oov_positions = np.flatnonzero(ids >= len(self._spellings))
        bounds = bounds // ID_TYPE.itemsize
        tokens = self._spellings.take(np.delete(ids, oov_positions))
        return pc.binary_join(
            to_list_array(tokens, bounds - oov_positions.searchsorted(bounds)),
            self._gap,
        )

    def _encode_words(self, words: pa.BinaryArray) -> pa.BinaryArray:
        data, bounds = get_byte_buffers(words)
        symbols = self._inner[data]
        symbols[bounds[1:] - 1] = self._final[data[bounds[1:] - 1]]
        slots = self._merges.encode(symbols, bounds)
        is_added_token = pc.is_in(words, pa.array(list(self._added), pa.binary()))
        for word_index in np.flatnonzero(is_added_token):
            slots[bounds[word_index] : bounds[word_index + 1]] = -1
            slots[bounds[word_index]] = self._added[words[word_index].as_py()]
        token_positions = np.flatnonzero(slots >= 0)
        return to_binary_array(
            slots[token_positions].astype(ID_TYPE), token_positions.searchsorted(bounds)
        )


def encode(docs: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Tokenize each text in full, adding the `token_ids` and `n_tokens` columns.

    A null or empty text has no tokens. Invalid UTF-8 is treated as U+FFFD, and a special token's
    string is encoded as that token. Rows are encoded independently, so null document ids and
    duplicate rows are allowed. Other columns are preserved unless an output column has the same
    name. Empty input produces empty output.

    A text needs up to 25 times its size in memory, even if it is a single word. Text that falls
    back to the `tokenizers` pre-tokenizer (see `pretokens`) also incurs that library's memory use.
    """
    encode_udf = make_blockwise_udf(tokenizer.encode_block, "binary", TEXT_BLOCK_BYTES)
    token_count = (F.length("token_ids") / ID_TYPE.itemsize).cast("long")
    encoded = docs.withColumn(
        "token_ids", encode_udf(F.make_valid_utf8(text_or_empty()))
    )
    return encoded.withColumn("n_tokens", token_count)


def decode(df: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Decode `token_ids`, including special tokens, into a `decoded` text column.

    Null or empty ids decode to an empty string. Out-of-vocabulary ids are skipped, and invalid
    UTF-8 becomes U+FFFD. Rows and other columns are handled as in `encode`.
    """
    decode_udf = make_blockwise_udf(tokenizer.decode_block, "binary", ID_BLOCK_BYTES)
    text = decode_udf(F.coalesce("token_ids", F.lit(b""))).cast("string")
    return df.withColumn("decoded", F.make_valid_utf8(text))


def _concat_groups(values: pa.BinaryArray, group_bounds: np.ndarray) -> pa.BinaryArray:
    data, bounds = get_byte_buffers(values)
    return to_binary_array(data, bounds[group_bounds])


def _validate_settings(settings: dict) -> None:
    model = settings["model"]
    pre_tokenizer = settings["pre_tokenizer"] or {"type": None}
    is_supported = (
        model["type"] == "BPE"
        and not any(model[option] for option in MODEL_OPTIONS)
        and pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]["type"]
        == "ByteLevel"
        and (settings["decoder"] or {"type": "ByteLevel"})["type"] == "ByteLevel"
        and not any(
            token[option]
            for token in settings["added_tokens"]
            for option in TOKEN_OPTIONS
        )
    )
    if not is_supported:
        raise ValueError(
            "Only byte-level BPE with plainly matched added tokens is supported."
        )
