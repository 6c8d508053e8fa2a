"""Builds the suffix array of one text shard and merges sorted suffixes across shards."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from pressmark.llm.arrays import sliding_uint64, is_run_start, ranges

# Two ranks and a position are packed into one signed 64-bit sort key.
RANK_BITS = 21
MAX_BYTES = 2**RANK_BITS - 1
INITIAL_DEPTH = 4
LANE = 64


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes in lexicographic order.

    Uses prefix doubling, following Larsson and Sadakane, "Faster suffix sorting" (2007). Suffixes with the same
    first ``depth`` bytes form a group, which is refined by the ranks ``depth`` bytes ahead. Singleton groups are
    skipped in later passes. Each pass refines all unsorted groups in a single sort.
    """
    size = len(text)
    if size > MAX_BYTES:
        raise ValueError(f"a shard holds at most {MAX_BYTES} bytes")
    symbols = np.append(text.astype(np.int64) + 1, np.zeros(INITIAL_DEPTH, np.int64))
    keys = np.zeros(size, np.int64)
    for offset in range(INITIAL_DEPTH):
        keys = keys << 9 | symbols[offset : offset + size]

    order = np.empty(size, np.int64)
    rank = np.zeros(size + 1, np.int32)
    slots = np.arange(size)
    suffixes = np.arange(size)
    depth = INITIAL_DEPTH
    while len(slots):
        packed = np.sort(keys << RANK_BITS | suffixes)
        order[slots] = suffixes = packed & MAX_BYTES
        is_group_start = is_run_start(packed >> RANK_BITS)
        rank[suffixes] = groups = np.maximum.accumulate(slots * is_group_start) + 1
        unsorted = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        slots = slots[unsorted]
        suffixes = suffixes[unsorted]
        keys = groups[unsorted] << RANK_BITS | rank[suffixes + depth]
        depth *= 2
    return order


def lcp_array(text: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix in ``order`` and its predecessor, up to ``limit``.

    Follows Kasai et al. (2001): in text order, the LCP decreases by at most one byte per suffix, so each comparison
    resumes from that bound. The scan is vectorised over many short lanes and compares eight bytes at a time.
    """
    size = len(text)
    packed_bytes = sliding_uint64(text)
    predecessors = np.empty(size, np.int64)
    lcp = np.empty(size, np.int64)
    predecessors[order] = np.append(size, order)[:-1]
    lane_lcp = np.zeros(-(-size // LANE), np.int64)
    for step in range(min(LANE, size)):
        current = np.arange(step, size, LANE)
        previous = predecessors[step::LANE].copy()
        max_lcp = np.minimum(limit, size - np.maximum(current, previous))
        lane_lcp = np.clip(lane_lcp[: len(current)] - 1, 0, max_lcp)
        active = np.flatnonzero(lane_lcp < max_lcp)
        while len(active):
            n_matched = lane_lcp[active]
            diff_bits = (
                packed_bytes[current[active] + n_matched]
                ^ packed_bytes[previous[active] + n_matched]
            )
            equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
            lane_lcp[active] = n_matched = n_matched + equal_bytes
            active = active[(equal_bytes == 8) & (n_matched < max_lcp[active])]
        lcp[step::LANE] = lane_lcp = np.minimum(lane_lcp, max_lcp)
    return lcp[order]


class _SortedRun(NamedTuple):
    """String indices in sorted order (``entries``) and each string's 8-byte prefix as an integer (``heads``)."""

    heads: np.ndarray
    entries: np.ndarray


def _bisect(
    strings: np.ndarray, entries: np.ndarray, targets: np.ndarray, low, high, predicate
) -> np.ndarray:
    """For each target, find the first index from ``low`` to ``high`` where ``predicate(string, target)`` is false."""
    low, high = low.copy(), high.copy()
    active = np.flatnonzero(low < high)
    while len(active):
        middle = (low[active] + high[active]) >> 1
        go_right = predicate(strings.take(entries[middle]), targets.take(active))
        low[active[go_right]], high[active[~go_right]] = (
            middle[go_right] + 1,
            middle[~go_right],
        )
        active = active[low[active] < high[active]]
    return low


def _merge_two(
    long_run: _SortedRun,
    short_run: _SortedRun,
    strings: np.ndarray,
    doc_ids: np.ndarray,
) -> _SortedRun:
    """Merge and deduplicate two sorted runs, comparing full strings only when their 8-byte prefixes are equal."""
    insert_at = np.searchsorted(long_run.heads, short_run.heads)
    tied = np.flatnonzero(
        long_run.heads.take(insert_at, mode="clip") == short_run.heads
    )
    targets = strings.take(short_run.entries[tied])
    stop = np.searchsorted(long_run.heads, short_run.heads[tied], "right")
    insert_at[tied] = start = _bisect(
        strings, long_run.entries, targets, insert_at[tied], stop, np.less
    )
    candidates = long_run.entries.take(start, mode="clip")
    is_match = strings.take(candidates) == targets
    short_doc_ids = doc_ids[short_run.entries[tied]]
    long_doc_ids = doc_ids[candidates]

    replacements = np.flatnonzero(is_match & (short_doc_ids < long_doc_ids))
    replacements = replacements[is_run_start(start[replacements])]
    match_stop = _bisect(
        strings,
        long_run.entries,
        targets.take(replacements),
        start[replacements] + 1,
        stop[replacements],
        np.equal,
    )
    keep_mask = np.ones(len(long_run.entries) + len(short_run.entries), bool)
    keep_mask[ranges(start[replacements], match_stop - start[replacements])] = False
    keep_mask[
        len(long_run.entries) + tied[is_match & (short_doc_ids > long_doc_ids)]
    ] = False

    order = np.insert(
        np.arange(len(long_run.entries)),
        insert_at,
        np.arange(len(long_run.entries), len(keep_mask)),
    )
    order = order[keep_mask[order]]
    return _SortedRun(
        *(np.concatenate(pair)[order] for pair in zip(long_run, short_run))
    )


def merge_and_deduplicate(
    strings: np.ndarray, doc_ids: np.ndarray, runs: Iterable[np.ndarray]
) -> np.ndarray:
    """Merge sorted runs by binary search. Among equal strings, keep those with the lowest document id.

    All ``strings`` must have the same length. Each run, like the result, is a non-empty array of indices into
    ``strings``. Within a run, equal strings must have the same document id.
    """
    prefixes = strings.astype("S8").view(">u8").astype(np.uint64)
    queue = deque(_SortedRun(prefixes[run], run) for run in runs)
    while len(queue) > 1:
        long_run, short_run = sorted(
            (queue.popleft(), queue.popleft()), key=lambda run: -len(run.entries)
        )
        queue.append(_merge_two(long_run, short_run, strings, doc_ids))
    return queue[0].entries
