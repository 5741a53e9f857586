"""Remove repeated word sequences, found by doubling the window length at each level.

A window can only be a duplicate if all the shorter windows inside it are. Short windows are
therefore counted first, and each level counts windows of twice the length only within the candidate
ranges from the previous level. Documents without a candidate range are pruned. The search ends when
no candidates remain, or at the target length, whose windows already cover every longer duplicate.

Each level has three steps. First, each *block* of documents deduplicates its windows locally and
sends every distinct window once to its hash *bucket*, so even a phrase in a third of all documents
causes no task skew. Next, each bucket tells the blocks which of their windows occur elsewhere.
Finally, each block merges those windows into ranges. Messages are routed through an `exchange`,
whose row and task counts scale with the size of the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.arrays import (
    EncodedWords,
    to_binary_array,
    to_list_array,
    to_struct_array,
    iter_block_slices,
    sizes_to_bounds,
    get_byte_buffers,
    run_bounds,
    mark_run_starts,
    split_words,
    concat_ranges,
    merge_into_spans,
    widen_hashes,
)
from tidewatch.llm.documents import (
    DOC_KEY,
    key_columns,
    make_blockwise_udf,
    text_or_empty,
    with_document_results,
)
from tidewatch.llm.exchange import FAN_OUT, PACKET_SCHEMA, Exchange, as_letters
from tidewatch.llm.ranges import (
    SPANS_TYPE,
    as_spans,
    count_covered,
    merge_ranges,
    uncovered_mask,
    pack_ranges,
    unpack_ranges,
)
from tidewatch.llm.storage import materialize
from tidewatch.workspace import scratch_dir

BLOCK_BYTES = 2 * 2**20
BUCKET_BYTES = 4 * 2**20

# Before the final level a collision only adds a false-positive candidate, so a short hash suffices.
OCCURRENCE_DTYPE = np.dtype([("position", "<u4"), ("hash", "<u4")])
# The final level determines the result, so it stores 96 hash bits on top of those implied by the
# bucket, plus the document key for ordering.
FULL_OCCURRENCE_DTYPE = np.dtype(
    [*OCCURRENCE_DTYPE.descr, ("second_hash", "<u8"), ("id", "<i8"), ("digest", "<i8")]
)
BLOCK_DOC_DTYPE = np.dtype([("id", "<i8"), ("digest", "<i8"), ("words", "<i8")])

# Message types: entries to check, positions of duplicate windows, and a block's document metadata.
ENTRIES, REPEATS, MEMBERS = range(3)

RESULT_SCHEMA = (
    f"n_words long, n_removed long, removed_spans {SPANS_TYPE}, kept_text string"
)


def remove_repeated_words(
    docs: DataFrame,
    window: int = 20,
    first_length: int = 5,
    bucket_bytes: int = BUCKET_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove every word covered by a sequence of `window` words that also occurs earlier.

    Words are split on ASCII whitespace and compared without normalization. Occurrences are ordered
    by document id and then by start position, and the first one is kept. Adds `n_words`,
    `n_removed`, `removed_spans` (word offsets) and `kept_text` (the remaining words joined by
    single spaces). `first_length` is the initial window length, `bucket_bytes` is the amount of
    text per bucket, and `fan_out` is the maximum number of rows a block sends. None of these three
    affects the result.

    A null text has no words, and nothing is removed from a text shorter than `window` words. Null
    ids sort last. Different texts with the same id are ordered by hash. Duplicate rows count as one
    document and all get the same result. Other columns are preserved unless a result column has the
    same name, and empty input produces an empty result. Memory use is up to 30 times the size of
    the text.
    """
    if min(window, first_length) < 1:
        raise ValueError("window and first_length must be positive.")
    null_ranges = F.lit(None).cast("array<long>").alias("ranges")
    candidates_df = docs.select(
        *key_columns(), text_or_empty().alias("text"), null_ranges
    )

    with scratch_dir(docs.sparkSession, "doubling") as scratch_path:
        length = first_length
        while length < window and not candidates_df.isEmpty():
            ranges_df = materialize(
                _find_duplicate_ranges(
                    candidates_df, length, window, bucket_bytes, fan_out
                ),
                scratch_path,
            )
            candidates_df = materialize(
                candidates_df.drop("ranges").join(ranges_df, DOC_KEY), scratch_path
            )
            length *= 2
        duplicates_df = materialize(
            _find_duplicate_ranges(candidates_df, window, window, bucket_bytes, fan_out)
        )

    def build_result_columns(text: Column) -> dict[str, Column]:
        result = make_blockwise_udf(_remove_ranges, RESULT_SCHEMA, BLOCK_BYTES)(
            text, "ranges"
        )
        field_names = "n_words", "n_removed", "removed_spans", "kept_text"
        return {name: result[name] for name in field_names}

    return with_document_results(docs, duplicates_df, build_result_columns)


def _find_duplicate_ranges(
    candidates_df: DataFrame, length: int, window: int, bucket_bytes: int, fan_out: int
) -> DataFrame:
    """Return each document's `ranges` of duplicate `length`-word windows.

    Only ranges of at least `window` words are returned. At the final level, where `length` equals
    `window`, first occurrences are excluded.
    """
    total_bytes = candidates_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    exchange = Exchange.between(total_bytes // bucket_bytes + 1, fan_out)
    entry_dtype = FULL_OCCURRENCE_DTYPE if length == window else OCCURRENCE_DTYPE
    # Sort so that a retried task builds the same blocks regardless of input row order.
    requests_df = candidates_df.sortWithinPartitions(DOC_KEY).mapInArrow(
        partial(
            _emit_bucket_entries, length=length, entry=entry_dtype, exchange=exchange
        ),
        PACKET_SCHEMA,
    )
    replies_df = exchange.deliver(
        requests_df,
        partial(_find_bucket_duplicates, entry=entry_dtype, exchange=exchange),
        PACKET_SCHEMA,
    )
    collect_ranges = partial(_collect_node_ranges, length=length, window=window)
    ranges_df = exchange.deliver(
        replies_df, collect_ranges, "id long, digest long, ranges array<long>"
    )
    return ranges_df.dropDuplicates(DOC_KEY)


def _emit_bucket_entries(
    batches: Iterator[pa.RecordBatch], length: int, entry: np.dtype, exchange: Exchange
) -> Iterator[pa.RecordBatch]:
    """Send each block's window entries to their hash buckets.

    The block's document metadata and local duplicates are addressed to its own home node.
    """
    block_id = TaskContext.get().partitionId() << 32
    for batch in batches:
        for block_slice in iter_block_slices(
            pc.binary_length(batch["text"]).to_numpy(), BLOCK_BYTES
        ):
            block = batch[block_slice]
            block = block.filter(
                mark_run_starts(*(block[name].to_numpy() for name in DOC_KEY))
            )
            words = split_words(block["text"])
            block_docs = np.rec.fromarrays(
                [*block.select(DOC_KEY), np.diff(words.bounds)], dtype=BLOCK_DOC_DTYPE
            )
            positions = _candidate_positions(words.bounds, block["ranges"], length)
            hashes, entries, duplicate_positions = _distinct_windows(
                words, block_docs, positions, length, entry
            )

            block_id += 1
            [home] = exchange.homes(np.array([block_id]))
            buckets = (hashes >> 32) * exchange.nodes >> 32
            bucket_bounds = run_bounds(buckets)
            make_messages = partial(as_letters, sender=block_id)
            block_state = pa.array(
                [duplicate_positions.astype("<u4").tobytes(), block_docs.tobytes()]
            )
            messages = [
                make_messages(
                    to_binary_array(entries, bucket_bounds),
                    address=buckets[bucket_bounds[:-1]],
                    kind=ENTRIES,
                ),
                make_messages(block_state, address=home, kind=[REPEATS, MEMBERS]),
            ]
            yield from exchange.post(pa.concat_tables(messages), home).to_batches()


def _candidate_positions(
    bounds: np.ndarray, ranges: pa.ListArray, length: int
) -> np.ndarray:
    """Return the start positions of windows inside `ranges`, or of all windows at the first level."""
    if ranges.null_count:
        rows = np.arange(len(ranges))
        starts = 0
        ends = np.diff(bounds)
    else:
        rows, starts, ends = unpack_ranges(ranges)
    return concat_ranges(
        bounds[rows] + starts, np.maximum(ends - starts - length + 1, 0)
    )


def _distinct_windows(
    words: EncodedWords,
    block_docs: np.ndarray,
    positions: np.ndarray,
    length: int,
    entry: np.dtype,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's sorted distinct window hashes, their entries, and local duplicate positions."""
    digests = b"".join(map(xxhash.xxh3_128_digest, words.distinct.to_pylist()))
    digest_halves = (
        np.frombuffer(digests, "<u8")
        .reshape(-1, 2)
        .T[: 2 if entry == FULL_OCCURRENCE_DTYPE else 1]
    )
    hashes = [
        widen_hashes(half[words.codes], 1, length)[positions] for half in digest_halves
    ]
    order = (
        np.lexsort(hashes[::-1])
        if entry == FULL_OCCURRENCE_DTYPE
        else np.argsort(hashes[0])
    )
    positions, hashes = positions[order], [half[order] for half in hashes]

    is_run_start = mark_run_starts(*hashes)
    fields = [positions[is_run_start], *(half[is_run_start] for half in hashes)]
    if entry == FULL_OCCURRENCE_DTYPE:
        rows = np.repeat(np.arange(len(block_docs)), block_docs["words"])[fields[0]]
        fields += [block_docs[name][rows] for name in DOC_KEY]
    is_duplicate = (
        ~is_run_start
        if entry == FULL_OCCURRENCE_DTYPE
        else ~(is_run_start & np.roll(is_run_start, -1))
    )
    return fields[1], np.rec.fromarrays(fields, dtype=entry), positions[is_duplicate]


def _find_bucket_duplicates(
    mail: pa.Table, bucket: int, entry: np.dtype, exchange: Exchange
) -> pa.Table:
    """Reply to each block with its duplicate positions in this bucket, and forward other messages."""
    requests, passthrough = (
        mail.filter(compare(mail["kind"], ENTRIES))
        for compare in (pc.equal, pc.not_equal)
    )
    data, bounds = get_byte_buffers(requests["content"].combine_chunks())
    entries = data.view(entry)

    is_duplicate = np.empty(len(entries), bool)
    if entry == FULL_OCCURRENCE_DTYPE:
        order = np.lexsort(
            [entries[name] for name in ("digest", "id", "hash", "second_hash")]
        )
        hash_bounds = run_bounds(entries["second_hash"][order], entries["hash"][order])
        doc_ranks = np.cumsum(
            mark_run_starts(*(entries[name][order] for name in DOC_KEY))
        )
        is_duplicate[order] = doc_ranks > np.repeat(
            doc_ranks[hash_bounds[:-1]], np.diff(hash_bounds)
        )
    else:
        order = np.argsort(entries["hash"])
        is_run_start = mark_run_starts(entries["hash"][order])
        is_duplicate[order] = ~(is_run_start & np.roll(is_run_start, -1))

    payloads = to_binary_array(
        entries["position"][is_duplicate],
        sizes_to_bounds(is_duplicate)[bounds // entry.itemsize],
    )
    senders = requests["sender"].to_numpy()
    replies = as_letters(
        payloads, address=exchange.homes(senders), sender=senders, kind=REPEATS
    )
    non_empty_replies = replies.filter(pc.greater(pc.binary_length(payloads), 0))
    return exchange.post(pa.concat_tables([non_empty_replies, passthrough]), bucket)


def _collect_node_ranges(
    mail: pa.Table, home: int, length: int, window: int
) -> pa.Table:
    """Return the duplicate ranges of all blocks assigned to node `home`."""
    mail = mail.sort_by("sender")
    messages_by_block = (
        mail[start:end]
        for start, end in pairwise(run_bounds(mail["sender"].to_numpy()))
    )
    return pa.concat_tables(
        _block_ranges(messages, length, window) for messages in messages_by_block
    )


def _block_ranges(mail: pa.Table, length: int, window: int) -> pa.Table:
    """Merge one block's duplicate window positions into word ranges per document."""

    def get_payload(kind: int) -> np.ndarray:
        return get_byte_buffers(
            mail["content"].filter(pc.equal(mail["kind"], kind)).combine_chunks()
        )[0]

    block_docs = get_payload(MEMBERS).view(BLOCK_DOC_DTYPE)
    is_duplicate = np.zeros(block_docs["words"].sum(), bool)
    is_duplicate[get_payload(REPEATS).view("<u4")] = True
    rows, starts, ends = merge_into_spans(
        np.flatnonzero(is_duplicate), sizes_to_bounds(block_docs["words"])
    )
    ends = ends + length - 1

    is_long_enough = ends - starts >= window
    doc_bounds = run_bounds(rows[is_long_enough])
    matched_docs = block_docs[rows[is_long_enough][doc_bounds[:-1]]]
    ranges = to_list_array(pack_ranges(starts, ends)[is_long_enough], doc_bounds)
    return pa.table(
        {"id": matched_docs["id"], "digest": matched_docs["digest"], "ranges": ranges}
    )


def _remove_ranges(texts: pa.Array, ranges: pa.ListArray) -> pa.StructArray:
    codes, vocabulary, bounds = split_words(texts)
    rows, starts, ends = spans = merge_ranges(*unpack_ranges(ranges))
    word_counts = np.diff(bounds)
    removed_counts = count_covered(spans, len(texts))
    kept_words = vocabulary.take(
        codes[uncovered_mask(bounds[rows] + starts, bounds[rows] + ends, len(codes))]
    )
    kept_texts = pc.binary_join(
        to_list_array(kept_words, sizes_to_bounds(word_counts - removed_counts)), b" "
    )
    return to_struct_array(
        n_words=word_counts,
        n_removed=removed_counts,
        removed_spans=as_spans(spans, len(texts)),
        kept_text=kept_texts.view(pa.string()),
    )
