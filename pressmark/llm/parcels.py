"""Shuffle batched arrays instead of individual rows.

One Spark row per entry is too expensive for operators that need an entry for every token or every few bytes.
Each task therefore packs all entries for an address into a *message*: a single row with compressed columns.
Spark groups messages by address like any other rows, and the next step deserializes them back into arrays.
The address count scales with the data to bound the input to each address. When there are too many addresses
for a sender to fill a message for each, :class:`MessageRouter` routes entries through intermediate addresses.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby, pairwise
from operator import itemgetter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, spark_partition_id, when
from pyspark.sql.types import StructType

from pressmark import scratch
from pressmark.llm.arrays import is_run_start, mix64
from pressmark.session import settings

# ``amount`` is a sender-defined metric that can be summed over all messages in a step.
SCHEMA = "kind string, address bigint, sender bigint, amount bigint, payload binary"
ARROW_SCHEMA = pa.schema(
    {
        "kind": pa.string(),
        "address": pa.int64(),
        "sender": pa.int64(),
        "amount": pa.int64(),
        "payload": pa.binary(),
    }
)
# Payloads are large and already compressed, so row groups are kept small and their size is checked at every row.
PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 * 2**20),
    "parquet.page.size.row.check.min": "1",
}
# Maximum tasks per stage. Above this limit, each task processes several addresses sequentially.
MAX_TASKS = 50_000
FREE_SHUFFLE_FILES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def _serialize_columns(columns: dict[str, np.ndarray]) -> bytes:
    """Split columns into byte planes and compress them, which works well for small or sorted numbers."""
    layout, planes = [], []
    for name, values in columns.items():
        is_nonneg_int = values.dtype.kind == "i" and values.min(initial=0) >= 0
        downcast = np.ascontiguousarray(
            values.T,
            np.min_scalar_type(values.max(initial=0)) if is_nonneg_int else None,
        )
        layout.append(
            (
                name,
                values.dtype.str,
                downcast.dtype.str,
                downcast.shape,
                downcast.nbytes,
            )
        )
        planes.append(
            downcast.reshape(-1)
            .view(np.uint8)
            .reshape(-1, downcast.itemsize)
            .T.tobytes()
        )
    return (
        json.dumps(layout).encode()
        + b"\n"
        + pa.compress(b"".join(planes), "zstd", asbytes=True)
    )


def _deserialize_columns(payload: bytes) -> dict[str, np.ndarray]:
    header, _, compressed = payload.partition(b"\n")
    layout, columns = json.loads(header), {}
    data = np.frombuffer(
        pa.decompress(
            compressed, sum(entry[-1] for entry in layout), "zstd", asbytes=True
        ),
        np.uint8,
    )
    for name, dtype, downcast_dtype, shape, n_bytes in layout:
        downcast = np.empty(math.prod(shape), downcast_dtype)
        for plane, values in enumerate(data[:n_bytes].reshape(downcast.itemsize, -1)):
            downcast.view(np.uint8)[plane :: downcast.itemsize] = values
        columns[name], data = (
            downcast.astype(dtype, copy=False).reshape(shape).T,
            data[n_bytes:],
        )
    return columns


def _to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch(
        [[row[i] for row in rows] for i in range(len(ARROW_SCHEMA))], ARROW_SCHEMA
    )


def make_message(
    kind: str, address: int, sender: int, *, amount: int = 0, **columns: np.ndarray
) -> pa.RecordBatch:
    """Build a single message. Its columns may differ in length."""
    return _to_record_batch(
        [(kind, int(address), int(sender), int(amount), _serialize_columns(columns))]
    )


def group_by_address(addresses: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (address, indices) for each distinct address, in ascending order."""
    order = _argsort_addresses(addresses)
    for start, stop in pairwise(
        [*np.flatnonzero(is_run_start(addresses[order])), len(order)]
    ):
        yield int(addresses[order[start]]), order[start:stop]


def _argsort_addresses(addresses: np.ndarray) -> np.ndarray:
    return np.argsort(
        addresses.astype(np.min_scalar_type(addresses.max(initial=0))), kind="stable"
    )


def _split(
    kind: str, addresses: np.ndarray, sender: int, **columns: np.ndarray
) -> pa.RecordBatch:
    return _to_record_batch(
        [
            (
                kind,
                address,
                sender,
                0,
                _serialize_columns(
                    {name: values[idx] for name, values in columns.items()}
                ),
            )
            for address, idx in group_by_address(addresses)
        ]
    )


class Inbox:
    """Messages received by one address, grouped by kind and ordered by sender."""

    def __init__(self, address: int, rows: Iterable[tuple]):
        self.address = address
        self._rows = defaultdict(list)
        for row in rows:
            self._rows[row[0]].append(row)

    def __iter__(self) -> Iterator[str]:
        """Iterate over the kinds that have at least one message."""
        return iter([kind for kind, rows in self._rows.items() if rows])

    def each(self, kind: str) -> Iterator[SimpleNamespace]:
        """Yield the deserialized columns and ``sender`` of each message of the given kind."""
        return (
            SimpleNamespace(sender=sender, **_deserialize_columns(payload))
            for _, _, sender, _, payload in self._rows[kind]
        )

    def only(self, kind: str) -> SimpleNamespace:
        (message,) = self.each(kind)
        return message

    def joined(self, kind: str, if_none: Iterable[str] = ()) -> SimpleNamespace:
        """Concatenate the columns of all messages of the given kind and add each entry's ``sender``.

        If there are no messages, return empty arrays for ``sender`` and the columns named in ``if_none``.
        """
        messages = [vars(message) for message in self.each(kind)]
        if not messages:
            return SimpleNamespace(
                **dict.fromkeys(("sender", *if_none), np.zeros(0, np.int64))
            )
        senders = [message.pop("sender") for message in messages]
        sizes = [len(next(iter(message.values()))) for message in messages]
        columns = {
            name: np.concatenate([message[name] for message in messages])
            for name in messages[0]
        }
        if "_from" not in columns:
            return SimpleNamespace(sender=np.repeat(senders, sizes), **columns)
        order = np.argsort(columns["_from"], kind="stable")
        columns["sender"] = columns.pop("_from")
        return SimpleNamespace(
            **{name: values[order] for name, values in columns.items()}
        )

    def answers(self, kind: str, request_addresses: np.ndarray) -> SimpleNamespace:
        """Return the responses to entries sent to ``request_addresses``, in the original request order."""
        indices = np.empty(len(request_addresses), np.int64)
        indices[_argsort_addresses(request_addresses)] = np.arange(
            len(request_addresses)
        )
        return SimpleNamespace(
            **{
                name: values[indices]
                for name, values in vars(self.joined(kind)).items()
            }
        )

    def unopened(self, kind: str) -> pa.RecordBatch:
        """Return messages without deserializing them, for forwarding to a later step."""
        return _to_record_batch(self._rows[kind])


Step = Callable[[Inbox], Iterable[pa.RecordBatch]]


def apply_without_shuffle(
    step: Step, messages_df: DataFrame, schema: str | StructType = SCHEMA
) -> DataFrame:
    """Run ``step`` for each address. Messages for an address must already be contiguous within one partition."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            tuple(cell.as_py() for cell in row)
            for batch in batches
            for row in zip(*batch.columns)
        )
        for address, address_rows in groupby(rows, itemgetter(1)):
            yield from step(Inbox(address, address_rows))

    return messages_df.select(*ARROW_SCHEMA.names).mapInArrow(process_partition, schema)


def shuffle_and_apply(
    step: Step, *message_dfs: DataFrame, tasks: int, schema: str | StructType = SCHEMA
) -> DataFrame:
    """Repartition messages by address and run ``step`` per address. Consecutive addresses go to different tasks."""
    tasks = min(tasks, MAX_TASKS)
    messages_df = reduce(lambda acc, df: acc.unionByName(df), message_dfs)
    messages_df = messages_df.repartitionById(
        tasks, pmod("address", lit(tasks)).cast("int")
    )
    return apply_without_shuffle(
        step, messages_df.sortWithinPartitions("address", "sender"), schema
    )


@dataclass(frozen=True)
class MessageRouter:
    """Routes entries between roughly ``addresses`` senders and the same number of receivers.

    Each task emits at most about ``fan_out`` messages, which avoids quadratic growth in the message count. With
    more addresses than that, entries pass through intermediate addresses as in a butterfly network: each hop resolves
    one more digit of the receiver and merges entries from more senders. Two hops support a million addresses.
    """

    addresses: int
    fan_out: int = 1024

    @property
    def hops(self) -> int:
        return max(1, math.ceil(math.log(self.addresses, self.fan_out)))

    def stop(self, hop: int, receivers: np.ndarray, senders: np.ndarray) -> np.ndarray:
        """Return the address of each entry after ``hop`` hops."""
        if hop == self.hops:
            return receivers
        base = math.ceil(self.addresses ** (1 / self.hops))
        receivers, senders = (
            mix64(endpoints.astype(np.uint64)).view(np.int64)
            for endpoints in (receivers, senders)
        )
        return receivers % base**hop + senders % base ** (self.hops - hop) * base**hop

    def deal(
        self, kind: str, receivers: np.ndarray, sender: int, **columns: np.ndarray
    ) -> pa.RecordBatch:
        """Partition entries into first-hop messages, preserving order. Use :meth:`relayed` to finish routing."""
        senders = np.full(len(receivers), sender)
        routing_columns = {"_to": receivers, "_from": senders} if self.hops > 1 else {}
        return _split(
            kind, self.stop(1, receivers, senders), sender, **columns, **routing_columns
        )

    def _pass_on(self, inbox: Inbox, hop: int) -> Iterator[pa.RecordBatch]:
        for kind in inbox:
            columns = vars(inbox.joined(kind))
            senders = columns.pop("sender")
            yield _split(
                kind,
                self.stop(hop, columns["_to"], senders),
                inbox.address,
                _from=senders,
                **columns,
            )

    def relayed(self, messages_df: DataFrame) -> DataFrame:
        """Route messages from :meth:`deal` through any intermediate hops, ready for :func:`shuffle_and_apply`."""
        for hop in range(2, self.hops + 1):
            messages_df = shuffle_and_apply(
                partial(self._pass_on, hop=hop), messages_df, tasks=self.addresses
            )
        return messages_df


def choose_address_count(
    spark: SparkSession, n_entries: int, entries_per_address: int
) -> int:
    """Return an address count that bounds the entries per address, increased if cores would otherwise be idle."""
    min_addresses = n_entries / entries_per_address
    return max(
        1,
        math.ceil(min_addresses),
        min(spark.sparkContext.defaultParallelism, math.ceil(16 * min_addresses)),
    )


def to_block_messages(
    rows: DataFrame, split_batch: Callable, encode_block: Callable
) -> DataFrame:
    """Convert rows to messages without a shuffle. Materialize the result to keep its addresses stable.

    ``split_batch(batch)`` returns one slice per block, and ``encode_block(address, block)`` yields a block's messages.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = (
            batch[block_slice]
            for batch in batches
            for block_slice in split_batch(batch)
        )
        for block_idx, block in enumerate(blocks):
            # A prime stride keeps the addresses of different input splits distinct modulo any task count.
            yield from encode_block(
                block["_split"][0].as_py() * (2**31 - 1) + block_idx, block
            )

    return rows.withColumn("_split", spark_partition_id()).mapInArrow(
        process_partition, SCHEMA
    )


class MessageStore:
    """Messages materialized in the shared scratch folder. ``store[kind]`` reads the messages of one kind.

    ``amount`` is totalled during the write for each kind in ``summed``. Upstream shuffle files are cleaned up
    immediately, since retries can read from the written table.
    """

    def __init__(self, messages_df: DataFrame, *summed: str):
        spark = messages_df.sparkSession
        observation = Observation()
        self._folder = scratch.temporary_folder(spark)
        sum_exprs = (
            F.sum(when(col("kind") == kind, col("amount"))).alias(kind)
            for kind in summed
        )
        observed_df = (
            messages_df.observe(observation, *sum_exprs) if summed else messages_df
        )
        with settings(spark, FREE_SHUFFLE_FILES):
            observed_df.write.mode("append").options(**PARQUET_OPTIONS).partitionBy(
                "kind"
            ).parquet(self._folder.uri)
        self._parcels = spark.read.schema(SCHEMA).parquet(self._folder.uri)
        self._totals = observation.get if summed else {}

    def total(self, kind: str) -> int:
        return self._totals[kind] or 0

    def __getitem__(self, kind: str) -> DataFrame:
        return self._parcels.where(col("kind") == kind)

    def discard(self, *kinds: str) -> None:
        """Delete messages of the given kinds (all by default). Call only once nothing will read them again."""
        self._folder.remove({f"kind={kind}" for kind in kinds} or None)
