"""Multi-hop all-to-all exchange of many small messages, using few shuffle rows.

If each of n senders shuffled one row to each of n nodes, the row count would grow quadratically
with the data. Instead, node ids are written in a bounded radix, and each *hop* sets one digit to
match the destination address. Messages with the same next node are batched into one *packet*, so
each sender or node emits a bounded number of rows per hop, and the number of hops is logarithmic
in the number of nodes.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidewatch.llm.arrays import (
    HASH_MULTIPLIER,
    to_binary_array,
    sizes_to_bounds,
    get_byte_buffers,
    run_bounds,
)

FAN_OUT = 512
NODES_PER_TASK = 6

# A message table has all of these columns except `size`, plus a binary `content` column.
HEADER_DTYPE = np.dtype(
    [("address", "<i4"), ("sender", "<i8"), ("kind", "i1"), ("size", "<i4")]
)
PACKET_SCHEMA = "node int, envelopes binary, contents binary"

Handler = Callable[[pa.Table, int], pa.Table]


def as_letters(contents: pa.BinaryArray, **envelope: np.ndarray | int) -> pa.Table:
    """Build a message table. `address`, `sender` and `kind` may each be an array or a scalar."""
    field_names = HEADER_DTYPE.names[:-1]
    fields = {
        name: np.full(len(contents), envelope[name], HEADER_DTYPE[name])
        for name in field_names
    }
    return pa.table({**fields, "content": contents})


@dataclass(frozen=True)
class Exchange:
    """A routing network of `radix ** hops` nodes."""

    radix: int
    hops: int

    @classmethod
    def between(cls, min_nodes: int, fan_out: int = FAN_OUT) -> Exchange:
        """Create a network of at least `min_nodes` nodes, with the fewest hops `fan_out` allows."""
        if fan_out < 2:
            raise ValueError("fan_out must be at least 2.")
        hops = next(hops for hops in count(1) if fan_out**hops >= min_nodes)
        return cls(next(radix for radix in count(1) if radix**hops >= min_nodes), hops)

    @property
    def nodes(self) -> int:
        """The number of nodes."""
        return self.radix**self.hops

    def homes(self, senders: np.ndarray) -> np.ndarray:
        """Hash each sender to the node where it sends messages and receives replies."""
        return (
            (senders.astype(np.uint64) * HASH_MULTIPLIER >> 32) * self.nodes >> 32
        ).astype(np.int64)

    def post(self, messages: pa.Table, node: int, hop: int = 0) -> pa.Table:
        """Batch the `messages` at `node` into one `PACKET_SCHEMA` row per next-hop node."""
        stride = self.radix**hop
        src_digit, dest_digits = (
            node_id // stride % self.radix
            for node_id in (node, messages["address"].to_numpy())
        )
        node_deltas = (dest_digits - src_digit) * stride
        order = np.argsort(node_deltas, kind="stable")
        messages, packet_bounds = messages.take(order), run_bounds(node_deltas[order])
        data, content_bounds = get_byte_buffers(messages["content"].combine_chunks())
        headers = np.rec.fromarrays(
            [*messages.columns[:-1], np.diff(content_bounds)], dtype=HEADER_DTYPE
        )
        return pa.table(
            {
                "node": (node + node_deltas[order[packet_bounds[:-1]]]).astype(
                    np.int32
                ),
                "envelopes": to_binary_array(headers, packet_bounds),
                "contents": to_binary_array(data, content_bounds[packet_bounds]),
            }
        )

    def deliver(
        self, packets_df: DataFrame, handler: Handler, schema: str
    ) -> DataFrame:
        """Route packets to their destinations and call `handler(messages, node)` once at each."""
        for hop in range(1, self.hops):
            packets_df = self._at_nodes(
                packets_df, partial(self.post, hop=hop), PACKET_SCHEMA
            )
        return self._at_nodes(packets_df, handler, schema)

    def _at_nodes(
        self, packets_df: DataFrame, handler: Handler, schema: str
    ) -> DataFrame:
        """Apply `handler` per node, partitioning by node id because hashing would skew the tasks."""
        num_cores = packets_df.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(
            min(self.nodes, num_cores), math.ceil(self.nodes / NODES_PER_TASK)
        )
        by_node = packets_df.repartitionById(num_partitions, "node").groupBy("node")
        return by_node.applyInArrow(
            lambda group: handler(_unpack_messages(group), group["node"][0].as_py()),
            schema,
        )


def _unpack_messages(packets: pa.Table) -> pa.Table:
    headers = get_byte_buffers(packets["envelopes"].combine_chunks())[0].view(
        HEADER_DTYPE
    )
    data = get_byte_buffers(packets["contents"].combine_chunks())[0]
    fields = {name: headers[name] for name in HEADER_DTYPE.names}
    return as_letters(to_binary_array(data, sizes_to_bounds(headers["size"])), **fields)
