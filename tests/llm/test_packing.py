"""Tests that sequence packing preserves every token and leaves no gaps in any sequence."""

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import count_rows, with_conflicting_columns
from tidewatch.llm import plans
from tidewatch.llm.packing import assemble_sequences, pack_documents
from tidewatch.llm.vocabulary import resolve_tokenizer_path


def create_encoded_df(spark, documents, num_partitions=1):
    token_ids = [
        None if ids is None else np.array(ids, "<u4").tobytes() for _, ids in documents
    ]
    doc_ids = pa.array([doc_id for doc_id, _ in documents], pa.int64())
    table = pa.table({"doc_id": doc_ids, "token_ids": pa.array(token_ids, pa.binary())})
    return (
        spark.createDataFrame(table)
        .repartition(num_partitions)
        .sortWithinPartitions("doc_id")
    )


def get_token_ids(row):
    return np.frombuffer(row.token_ids, "<u4").tolist()


def collect_in_stream_order(segments_df, length):
    position = 0
    for segment in sorted(
        segments_df.collect(), key=lambda row: (row.sequence_id, row.offset)
    ):
        assert divmod(position, length) == (segment.sequence_id, segment.offset)
        assert 0 < segment.length <= length - segment.offset
        position += segment.length
        yield segment


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    documents = [
        (1, None),
        (2, []),
        (None, [7]),
        (3, [8] * 15),
        (3, [8] * 15),
        (4, range(2, 9000)),
    ]
    encoded_df = with_conflicting_columns(
        create_encoded_df(spark, documents, 9), "offset", "part", "doc_tokens", "length"
    )
    reconstructed = []
    for segment in collect_in_stream_order(pack_documents(encoded_df, 1, 16), 16):
        if segment.start == 0:
            reconstructed.append([segment.doc_id, segment.doc_tokens, ()])
        assert segment.start == len(reconstructed[-1][2])
        reconstructed[-1][2] += tuple(get_token_ids(segment))
    assert count_rows(reconstructed) == count_rows(
        (i, len(ids or []) + 1, (*(ids or []), 1)) for i, ids in documents
    )


@pytest.mark.parametrize(
    "last, tail",
    [([5, 6, 7, 8, 9], [9, 1]), ([5, 6, 7, 8, 9, 9], [9, 9, 1, 0, 0, 0, 0, 0])],
)
def test_pads_sequence_unless_length_is_power_of_two(spark, last, tail):
    segments_df = pack_documents(
        create_encoded_df(spark, [(1, [2, 3, 4]), (2, last)]), 1, 8
    )
    first, second = (
        assemble_sequences(segments_df, 0, 8).orderBy("sequence_id").collect()
    )
    assert (get_token_ids(first), get_token_ids(second)) == (
        [2, 3, 4, 1, 5, 6, 7, 8],
        tail,
    )
    assert [tuple(boundary) for boundary in first.boundaries] == [
        (0, 4, 1, 0),
        (4, 4, 2, 0),
    ]


def test_empty_input_produces_no_sequences(spark):
    assert (
        assemble_sequences(pack_documents(create_encoded_df(spark, []), 1), 0).count()
        == 0
    )


def test_preserves_all_tokens_of_sample_corpus(spark, sample_dir, sample_documents):
    reference_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(plans.BPE_FILE))
    token_ids_by_doc = {
        doc_id: [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for doc_id, text in sample_documents
    }
    token_counts = defaultdict(int)
    for segment in collect_in_stream_order(
        plans.sequence_packing(spark, sample_dir), 2048
    ):
        token_ids = np.array(token_ids_by_doc[segment.doc_id], "<u4")
        assert (segment.start, segment.doc_tokens) == (
            token_counts[segment.doc_id],
            len(token_ids),
        )
        assert segment.ids_crc32 == zlib.crc32(
            token_ids[segment.start : segment.start + segment.length]
        )
        token_counts[segment.doc_id] += segment.length
    assert token_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
