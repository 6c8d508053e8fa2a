"""Exact substring deduplication across documents, using suffix arrays.

A *window* is the fixed-length substring starting at a given byte. The corpus is sharded within its input
partitions, then processed in four stages:

1. Shards compare *anchors* (minimizers): the minimum hash over the shorter substrings of a window. Equal windows
   have equal anchors, so a window whose anchor occurs in no other document cannot be a duplicate. This prefilter
   has no false negatives and avoids sorting and shuffling most of the text.
2. Each shard builds a suffix array over the candidate text and finds local duplicates from common prefixes. Only
   one window per distinct string is forwarded, so even a very frequent passage is shuffled once per shard.
3. The sorted suffixes are partitioned by a second, shorter anchor, and each partition is merged across shards by
   binary search. With very many shards this takes several levels, each forwarding only the windows it retains.
4. Duplicate windows are routed back to their source shards and removed.

Hashes are used only for filtering and partitioning. Every removal is based on an exact byte comparison.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    exists,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from pressmark.functions.columns import quoted
from pressmark.llm import arrays
from pressmark.llm.parcels import (
    Inbox,
    MessageRouter,
    MessageStore,
    choose_address_count,
    group_by_address,
    shuffle_and_apply,
    to_block_messages,
    apply_without_shuffle,
    make_message,
)
from pressmark.llm.suffix_array import (
    MAX_BYTES,
    lcp_array,
    merge_and_deduplicate,
    suffix_array,
)

RESULT_SCHEMA = "n_bytes bigint, spans array<struct<start: bigint, stop: bigint>>, pieces array<binary>"
RUN_COLUMNS = ("text", "start", "count", "owner", "shard")
MAX_DOC_ID = 2**63 - 1
# Anchors are hashed in batches of this many bytes so that the working set fits in the CPU cache.
HASH_BATCH_SIZE = 2**15
SORT_BATCH_BYTES = MAX_BYTES * 7 // 8
# Long anchors rarely match by chance. Short ones rarely change, which keeps adjacent windows in the same partition.
SCREENING_WIDTH, ROUTING_WIDTH = 32, 14


class _DedupConfig(NamedTuple):
    """The window length, the partition counts for anchor comparison and merging, and the message router."""

    length: int
    buckets: int
    merges: int
    post: MessageRouter


class _Windows(NamedTuple):
    """Windows in a local buffer: each one's buffer offset, and its start, document id and shard in the corpus."""

    offset: np.ndarray
    start: np.ndarray
    owner: np.ndarray
    shard: np.ndarray

    def take(self, indices: np.ndarray) -> _Windows:
        return _Windows(*(column[indices] for column in self))


def _anchor_width(length: int, max_width: int) -> int:
    return max(1, min(max_width, length * 2 // 3))


def _window_min_hashes(text: np.ndarray, length: int, width: int) -> np.ndarray:
    """Return the minimum hash over the ``width``-byte substrings of each window."""
    covered = min(8, width)
    hashes = arrays.sliding_uint64(text) & np.uint64(256**covered - 1)
    while step := min(covered, width - covered):
        hashes = arrays.mix64(hashes[:-step]) + hashes[step:]
        covered = covered + step
    hashes = hashes * arrays.HASH_MULTIPLIER
    covered = 1
    while step := min(covered, length - width + 1 - covered):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes[: len(text) - length + 1]


def _iter_anchors(
    text: np.ndarray, length: int, max_width: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the start offset and the anchors of each batch of windows."""
    for batch_start in range(0, len(text) - length + 1, HASH_BATCH_SIZE):
        batch = text[batch_start : batch_start + HASH_BATCH_SIZE + length - 1]
        yield batch_start, _window_min_hashes(
            batch, length, _anchor_width(length, max_width)
        )


def _find_anchor_runs(shard: SimpleNamespace, length: int) -> SimpleNamespace:
    """Return the runs of consecutive windows with the same row and anchor, plus the distinct ``anchors``."""
    row_ends = np.cumsum(shard.sizes)
    is_row_start = np.zeros(len(shard.text) + 1, bool)
    is_row_start[row_ends] = True
    starts = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    for batch_start, min_hashes in _iter_anchors(shard.text, length, SCREENING_WIDTH):
        run_starts = np.flatnonzero(
            arrays.is_run_start(min_hashes)
            | is_row_start[batch_start : batch_start + len(min_hashes)]
        )
        starts.append(batch_start + run_starts)
        anchors.append(arrays.mix64(min_hashes[run_starts]))

    start = np.concatenate(starts)
    row = arrays.segment_ids(np.diff(np.searchsorted(start, row_ends), prepend=0))
    count = (
        np.minimum(np.append(start, len(shard.text))[1:], row_ends[row] - length + 1)
        - start
    )
    is_valid = count > 0
    distinct, anchor_ids = np.unique(
        np.concatenate(anchors)[is_valid], return_inverse=True
    )
    return SimpleNamespace(
        start=start[is_valid],
        count=count[is_valid],
        row=row[is_valid],
        anchor=anchor_ids,
        anchors=distinct,
    )


def _anchor_addresses(anchors: np.ndarray, n_addresses: int) -> np.ndarray:
    return anchors.astype(np.uint32) % np.uint32(n_addresses)


def _extract_window_bytes(
    text: np.ndarray, start: np.ndarray, count: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes covered by window runs (sorted by start) and each run's offset into those bytes."""
    run_sizes = np.minimum(np.diff(start, append=len(text)), count + length - 1)
    return text[arrays.ranges(start, run_sizes)], arrays.start_offsets(run_sizes)


def _find_consecutive_runs(
    windows: np.ndarray, *group_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive windows with equal ``group_keys``."""
    run_keys = (windows - np.arange(len(windows)), *group_keys)
    run_starts = np.flatnonzero(
        np.any([arrays.is_run_start(values) for values in run_keys], axis=0)
    )
    return run_starts, np.diff(run_starts, append=len(windows))


def _serialize_shard(address: int, block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    text = arrays.concat_bytes(block["text"])
    sizes = arrays.byte_lengths(block["text"])
    yield make_message(
        "shard",
        address,
        address,
        amount=len(text),
        text=text,
        sizes=sizes,
        ids=block["id"].to_numpy(),
    )
    passthrough = block.select(["carried"])
    serialized = (
        passthrough.schema.serialize().to_pybytes()
        + passthrough.serialize().to_pybytes()
    )
    yield make_message(
        "carried", address, address, stream=np.frombuffer(serialized, np.uint8)
    )


def _emit_anchors(inbox: Inbox, layout: _DedupConfig) -> Iterator[pa.RecordBatch]:
    """Emit each distinct anchor once, flagging those that occur in more than one row of the shard."""
    anchor_runs = _find_anchor_runs(inbox.only("shard"), layout.length)
    sample_row = np.empty(len(anchor_runs.anchors), np.int64)
    in_multiple_rows = np.zeros(len(anchor_runs.anchors), bool)
    sample_row[anchor_runs.anchor] = anchor_runs.row
    in_multiple_rows[
        anchor_runs.anchor[sample_row[anchor_runs.anchor] != anchor_runs.row]
    ] = True
    buckets = _anchor_addresses(anchor_runs.anchors, layout.buckets)
    high_bits = (anchor_runs.anchors >> np.uint64(32)).astype(np.uint32)
    yield layout.post.deal(
        "anchors", buckets, inbox.address, anchor=high_bits, twice=in_multiple_rows
    )


def _mark_shared_anchors(
    inbox: Inbox, layout: _DedupConfig
) -> Iterator[pa.RecordBatch]:
    received = inbox.joined("anchors")
    _, anchor_ids, shard_counts = np.unique(
        received.anchor, return_inverse=True, return_counts=True
    )
    is_shared = received.twice | (shard_counts > 1)[anchor_ids]
    yield layout.post.deal("shared", received.sender, inbox.address, shared=is_shared)
    yield make_message("tally", inbox.address, inbox.address, amount=is_shared.sum())


def _deduplicate_windows(
    text: np.ndarray, windows: _Windows, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one retained window index per distinct string, in suffix order, choosing the lowest document id.

    Also return each window's *delta*: its offset from the retained window if their document ids match, else 0.
    """
    order = suffix_array(text)
    window_at = np.full(len(text), -1)
    window_at[windows.offset] = np.arange(len(windows.offset))
    indices = window_at[order]
    group_ids = np.cumsum(lcp_array(text, order, length) < length)
    indices, is_group_start = indices[indices >= 0], arrays.is_run_start(
        group_ids[indices >= 0]
    )
    doc_ids = windows.owner[indices]
    group_ids = np.cumsum(is_group_start) - 1
    has_min_id = (
        doc_ids
        == np.minimum.reduceat(doc_ids, np.flatnonzero(is_group_start))[group_ids]
    )
    indices = indices[has_min_id]
    group_ids = group_ids[has_min_id]
    retained = indices[arrays.is_run_start(group_ids)]
    deltas = np.zeros(len(windows.start), np.int64)
    deltas[indices] = windows.start[indices] - windows.start[retained][group_ids]
    return retained, deltas


def _route_duplicates(
    windows: _Windows,
    retained: np.ndarray,
    deltas: np.ndarray,
    router: MessageRouter,
    sender: int,
) -> pa.RecordBatch:
    """Route duplicate windows back to their source shards.

    A window with a nonzero delta (the ``echo`` field) is removed only if its retained copy is dropped later.
    """
    is_duplicate = np.ones(len(deltas), bool)
    is_duplicate[retained] = False
    start = windows.start[is_duplicate]
    shard = windows.shard[is_duplicate]
    delta = deltas[is_duplicate]
    run_starts, counts = _find_consecutive_runs(start, shard, delta)
    return router.deal(
        "lost",
        shard[run_starts],
        sender,
        start=start[run_starts],
        count=counts,
        echo=delta[run_starts],
    )


def _partition_sorted_runs(
    text: np.ndarray,
    windows: _Windows,
    retained: np.ndarray,
    layout: _DedupConfig,
    sender: int,
    hop: int,
) -> pa.RecordBatch:
    """Partition the retained windows into one sorted run per address of the next merge level."""
    rank = np.full(len(windows.start), -1)
    rank[retained] = np.arange(len(retained))
    by_position = np.flatnonzero(rank >= 0)
    anchors = (
        arrays.mix64(min_hashes)
        for _, min_hashes in _iter_anchors(text, layout.length, ROUTING_WIDTH)
    )
    merge_addresses = np.concatenate(
        [_anchor_addresses(batch, layout.merges) for batch in anchors]
    )[windows.offset[by_position]]
    runs = []
    for address, indices in group_by_address(
        layout.post.stop(hop, merge_addresses, windows.shard[by_position])
    ):
        outgoing = windows.take(by_position[indices])
        run_starts, count = _find_consecutive_runs(
            outgoing.start,
            outgoing.start - outgoing.offset,
            outgoing.owner,
            outgoing.shard,
        )
        run_text, offset = _extract_window_bytes(
            text, outgoing.offset[run_starts], count, layout.length
        )
        window_runs = outgoing.take(run_starts)._replace(offset=offset)
        order = np.argsort(rank[by_position[indices]])
        runs.append(
            make_message(
                "run",
                address,
                sender,
                text=run_text,
                order=order,
                count=count,
                **window_runs._asdict(),
            )
        )
    return pa.concat_batches(runs)


def _sort_shard(inbox: Inbox, layout: _DedupConfig) -> Iterator[pa.RecordBatch]:
    """Find duplicates within a shard and forward the remaining candidate windows in suffix order."""
    if "shared" not in inbox:
        return
    shard, length = inbox.only("shard"), layout.length
    anchor_runs = _find_anchor_runs(shard, length)
    is_candidate = inbox.answers(
        "shared", _anchor_addresses(anchor_runs.anchors, layout.buckets)
    ).shared[anchor_runs.anchor]
    starts = anchor_runs.start[is_candidate]
    counts = anchor_runs.count[is_candidate]
    doc_ids = shard.ids[anchor_runs.row[is_candidate]]
    run_sizes = np.minimum(np.diff(starts, append=len(shard.text)), counts + length - 1)
    for batch in arrays.slice_by_size(run_sizes, SORT_BATCH_BYTES):
        start, count = starts[batch], counts[batch]
        (text, offset), window_doc_ids = _extract_window_bytes(
            shard.text, start, count, length
        ), np.repeat(doc_ids[batch], count)
        shard_ids = np.broadcast_to(inbox.address, window_doc_ids.shape)
        windows = _Windows(
            arrays.ranges(offset, count),
            arrays.ranges(start, count),
            window_doc_ids,
            shard_ids,
        )
        retained, deltas = _deduplicate_windows(text, windows, length)
        yield _route_duplicates(windows, retained, deltas, layout.post, inbox.address)
        yield _partition_sorted_runs(
            text, windows, retained, layout, inbox.address, hop=1
        )


def _merge_runs(
    inbox: Inbox, layout: _DedupConfig, hop: int
) -> Iterator[pa.RecordBatch]:
    yield inbox.unopened("lost")
    runs = list(inbox.each("run"))
    length = layout.length
    if not runs:
        return
    text, start, count, doc_id, shard = (
        np.concatenate([vars(run)[name] for run in runs]) for name in RUN_COLUMNS
    )
    sizes, text_sizes = np.array([(len(run.order), len(run.text)) for run in runs]).T
    offset = np.concatenate(
        [run.offset + base for run, base in zip(runs, arrays.start_offsets(text_sizes))]
    )
    windows = _Windows(
        arrays.ranges(offset, count),
        arrays.ranges(start, count),
        *np.repeat([doc_id, shard], count, 1),
    )
    strings = np.ndarray(len(text) - length + 1, f"S{length}", text, strides=(1,))[
        windows.offset
    ]
    orders = (run.order + base for run, base in zip(runs, arrays.start_offsets(sizes)))
    retained = merge_and_deduplicate(strings, windows.owner, orders)
    yield _route_duplicates(
        windows, retained, np.zeros(len(strings), np.int64), layout.post, inbox.address
    )
    if hop < layout.post.hops:
        yield _partition_sorted_runs(
            text, windows, retained, layout, inbox.address, hop + 1
        )


def _resolve_duplicate_windows(runs: SimpleNamespace, size: int) -> np.ndarray:
    windows = arrays.ranges(runs.start, runs.count)
    deltas = np.repeat(runs.echo, runs.count)
    is_duplicate = np.zeros(size, bool)
    is_duplicate[windows] = deltas == 0
    is_duplicate[windows] = is_duplicate[windows - deltas]
    return np.flatnonzero(is_duplicate)


def _merge_spans(
    start: np.ndarray, stop: np.ndarray, row: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping spans within each row. The spans must be in ascending order."""
    is_span_start = arrays.is_run_start(row) | (start > np.roll(stop, 1))
    return start[is_span_start], stop[np.roll(is_span_start, -1)], row[is_span_start]


def _remove_shard_duplicates(
    inbox: Inbox, length: int, whole_characters: bool
) -> Iterator[pa.RecordBatch]:
    shard = inbox.only("shard")
    row_start = arrays.start_offsets(shard.sizes)
    row_stop = np.cumsum(shard.sizes)
    duplicates = _resolve_duplicate_windows(
        inbox.joined("lost", if_none=("start", "count", "echo")), len(shard.text)
    )
    start, stop, row = _merge_spans(
        duplicates, duplicates + length, np.searchsorted(row_stop, duplicates, "right")
    )
    if whole_characters:
        is_continuation = np.append(shard.text >> 6 == 0b10, False)
        for _ in range(3):
            start = start - is_continuation[start]
            stop = stop + is_continuation[stop]
        start, stop, row = _merge_spans(
            np.maximum(start, row_start[row]), np.minimum(stop, row_stop[row]), row
        )
    n_spans = np.bincount(row, minlength=len(shard.sizes))

    spans = pa.StructArray.from_arrays(
        [start - row_start[row], stop - row_start[row]], ["start", "stop"]
    )
    text = shard.text.tobytes()
    piece_bounds = zip(
        np.sort(np.append(row_start, stop)).tolist(),
        np.sort(np.append(start, row_stop)).tolist(),
    )
    pieces = pa.array([text[begin:end] for begin, end in piece_bounds], pa.binary())
    yield pa.record_batch(
        {
            "carried": pa.ipc.open_stream(
                inbox.only("carried").stream.tobytes()
            ).read_next_batch()["carried"],
            "n_bytes": shard.sizes,
            "spans": arrays.list_array(n_spans, spans),
            "pieces": arrays.list_array(n_spans + 1, pieces),
        }
    )


def remove_duplicate_spans(
    docs: DataFrame,
    length: int = 50,
    carry: Sequence[str] = ("doc_id",),
    whole_characters: bool = False,
    shard_bytes: int = 4 * 2**20,
    entries_per_task: int = 1_000_000,
    fan_out: int = MessageRouter.fan_out,
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that also occurs under a smaller ``doc_id``.

    Return one row per input row: the ``carry`` columns, ``n_bytes`` of the UTF-8 ``text``, the maximal removed
    ``spans`` (start, stop), and the ``pieces`` before, between and after them. Substrings never cross document
    boundaries and are matched against the original input. With ``whole_characters``, spans are expanded to
    character boundaries. ``shard_bytes``, ``entries_per_task`` and ``fan_out`` limit the work per task and do
    not affect the result.

    Null text is treated as empty, and long texts are searched in full. Duplicates within one document, or
    between rows with the same id, are kept. Null ids sort last. Other columns are ignored regardless of their
    names, and empty input produces empty output.
    """
    if not 1 <= length <= HASH_BATCH_SIZE:
        raise ValueError(f"length must be from 1 to {HASH_BATCH_SIZE}")
    spark = docs.sparkSession
    input_df = docs.select(
        struct(*map(quoted, carry)).alias("carried"),
        coalesce(col("doc_id").cast("bigint"), lit(MAX_DOC_ID)).alias("id"),
        "text",
    )
    shard_messages = to_block_messages(
        input_df,
        lambda batch: arrays.text_slices(batch["text"], shard_bytes),
        _serialize_shard,
    )
    shards = MessageStore(shard_messages, "shard")
    n_tasks = choose_address_count(spark, shards.total("shard"), 4 * shard_bytes)

    windows_per_anchor = (length - _anchor_width(length, SCREENING_WIDTH)) // 2 + 1
    n_buckets = choose_address_count(
        spark, shards.total("shard") // windows_per_anchor, entries_per_task
    )
    layout = _DedupConfig(
        length, n_buckets, 0, router := MessageRouter(n_buckets, fan_out)
    )
    anchor_messages = router.relayed(
        apply_without_shuffle(partial(_emit_anchors, layout=layout), shards["shard"])
    )
    anchor_flags = MessageStore(
        shuffle_and_apply(
            partial(_mark_shared_anchors, layout=layout),
            anchor_messages,
            tasks=n_buckets,
        ),
        "tally",
    )

    n_merges = choose_address_count(
        spark, anchor_flags.total("tally") * windows_per_anchor, entries_per_task
    )
    layout = _DedupConfig(
        length, n_buckets, n_merges, MessageRouter(max(n_buckets, n_merges), fan_out)
    )
    runs = shuffle_and_apply(
        partial(_sort_shard, layout=layout),
        shards["shard"],
        router.relayed(anchor_flags["shared"]),
        tasks=n_tasks,
    )
    for hop in range(1, layout.post.hops + 1):
        runs = shuffle_and_apply(
            partial(_merge_runs, layout=layout, hop=hop), runs, tasks=n_merges
        )
    duplicates = layout.post.relayed(MessageStore(runs)["lost"])

    schema = StructType(
        [input_df.schema["carried"], *StructType.fromDDL(RESULT_SCHEMA)]
    )
    remove_duplicates = partial(
        _remove_shard_duplicates, length=length, whole_characters=whole_characters
    )
    result_df = shuffle_and_apply(
        remove_duplicates,
        shards["shard"],
        shards["carried"],
        duplicates,
        tasks=n_tasks,
        schema=schema,
    )
    return result_df.select("carried.*", *schema.names[1:])


def remaining_bytes() -> Column:
    """Concatenate the remaining ``pieces`` of a :func:`remove_duplicate_spans` row into one binary value."""
    return array_join(col("pieces").cast("array<string>"), "").cast("binary")


def deduplicate_substrings(docs: DataFrame, length: int = 50) -> DataFrame:
    """Deduplicate ``text`` with :func:`remove_duplicate_spans`, preserving all other columns.

    Partially covered characters are removed entirely. Documents whose text is fully removed are dropped.
    Documents with no removed spans are unchanged, even if their text is null or empty.
    """
    other_columns = struct(*(quoted(name) for name in docs.columns if name != "text"))
    input_df = docs.select(
        "doc_id",
        "text",
        other_columns.alias("others"),
        isnull("text").alias("was_null"),
    )
    deduplicated_df = remove_duplicate_spans(
        input_df, length, carry=("others", "was_null"), whole_characters=True
    )
    text = when(~col("was_null"), remaining_bytes().cast("string"))
    retained_df = deduplicated_df.where(
        (F.size("spans") == 0) | exists("pieces", lambda piece: F.length(piece) > 0)
    )
    return retained_df.select(
        *(
            (text if name == "text" else col("others")[name]).alias(name)
            for name in docs.columns
        )
    )
