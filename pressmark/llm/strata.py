"""Builds and searches the postings of one shard of the length-stratified index.

A *stratum* is the set of documents with the same length normaliser. Within a stratum, a term's score contribution
depends only on its frequency, so its postings are grouped into *runs* by stratum and term frequency, highest
frequency first. All documents in a run share one impact score, and the first run gives an upper bound on the
term's contribution in that stratum.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from pressmark.llm.arrays import (
    byte_lengths,
    concat_bytes,
    list_array,
    dictionary_encode_words,
    is_run_start,
    segment_ids,
    ranges,
    start_offsets,
)

SPACE = ord(" ")
# Terms consist of ASCII letters, ASCII digits and non-ASCII bytes. All other bytes map to spaces.
SEPARATOR_TO_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else SPACE for byte in range(256)],
    np.uint8,
)
# Fixed-point scales: impacts are in millionths, normalisers in hundredths and saturation in tenths.
IMPACT_UNIT, DAMPING_UNIT = 10**6, 1000
INITIAL_VISIT_COUNT = 8


class CorpusStats(NamedTuple):
    """The number of documents with at least one term, and the total number of term occurrences."""

    n_documents: int
    n_terms: int


def _replace_separators(texts: pa.Array) -> pa.Array:
    offsets = np.append(0, np.cumsum(byte_lengths(texts)))
    return pa.LargeStringArray.from_buffers(
        len(texts),
        *map(pa.py_buffer, (offsets, SEPARATOR_TO_SPACE[concat_bytes(texts)])),
    )


def count_terms(texts: pa.Array) -> CorpusStats:
    sizes = byte_lengths(texts)
    starts = start_offsets(sizes)[sizes > 0]
    is_term_byte = SEPARATOR_TO_SPACE[concat_bytes(texts)] != SPACE
    is_boundary = is_run_start(is_term_byte)
    is_boundary[starts] = True
    return CorpusStats(
        int(np.logical_or.reduceat(is_term_byte, starts).sum()),
        int(np.count_nonzero(is_boundary & is_term_byte)),
    )


def _sizes_from_offsets(starts: np.ndarray, total: int) -> np.ndarray:
    return np.diff(starts, append=total)


def build_shard_postings(
    doc_ids: np.ndarray, texts: pa.Array, totals: CorpusStats, length_weight: int
) -> pa.RecordBatch:
    """Build one row per term, sorted by term, with its ``df``, ``docs`` and per-run ``stratum``, ``tf`` and ``size``.

    Document and stratum indices are local to the shard. The row for the empty term holds the metadata that
    resolves them, in ``doc_ids`` and ``normalisers``.
    """
    terms, tokens, lengths = dictionary_encode_words(_replace_separators(texts))
    scale = length_weight * totals.n_documents
    n_terms = max(1, totals.n_terms)
    doc_normalisers = np.array(
        [
            100 - length_weight + scale * (length - 1) // n_terms
            for length in lengths.tolist()
        ]
    )
    by_stratum = np.argsort(doc_normalisers, kind="stable")
    normalisers, doc_strata = np.unique(
        doc_normalisers[by_stratum], return_inverse=True
    )

    term_doc_keys = np.sort(
        tokens.astype(np.int64) * len(doc_ids)
        + np.repeat(np.argsort(by_stratum), lengths)
    )
    key_starts = np.flatnonzero(is_run_start(term_doc_keys))
    tf, (term, doc) = _sizes_from_offsets(key_starts, len(term_doc_keys)), np.divmod(
        term_doc_keys[key_starts], len(doc_ids)
    )
    sort_keys = (
        np.cumsum(is_run_start(term * len(normalisers) + doc_strata[doc]))
        * (tf.max() + 1)
        - tf
    )
    by_tf = np.argsort(sort_keys, kind="stable")
    run_starts = np.flatnonzero(is_run_start(sort_keys[by_tf]))
    first_postings = by_tf[run_starts]

    doc_freq = np.bincount(term)
    n_runs = np.bincount(term[first_postings])
    runs = {
        "stratum": doc_strata[doc[first_postings]],
        "tf": tf[first_postings],
        "size": _sizes_from_offsets(run_starts, len(doc)),
    }
    is_metadata_row = byte_lengths(terms) == 0
    columns = {
        "term": terms.cast(pa.string()),
        "df": doc_freq,
        **{
            name: list_array(n_runs, values.astype(np.int32))
            for name, values in runs.items()
        },
        "docs": list_array(doc_freq, doc[by_tf].astype(np.int32)),
        "doc_ids": list_array(is_metadata_row * len(doc_ids), doc_ids[by_stratum]),
        "normalisers": list_array(is_metadata_row * len(normalisers), normalisers),
    }
    return pa.record_batch(columns).sort_by("term")


def flatten_lists(lists: pa.ChunkedArray) -> pa.Array:
    return lists.combine_chunks().flatten()


def list_sizes(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().value_lengths().to_numpy()


class Shard:
    """A searchable subset of :func:`build_shard_postings` rows, which must include the row for the empty term.

    Term ids are row indices. A *cell* holds the runs of one term in one stratum. ``n_visits`` counts the strata
    scored across all searches.
    """

    def __init__(self, rows: pa.Table, saturation: int):
        stratum, tf, self._run_sizes, self._docs, self._doc_ids, normalisers = (
            flatten_lists(rows[name]).to_numpy().astype(np.int64)
            for name in ("stratum", "tf", "size", "docs", "doc_ids", "normalisers")
        )
        self.n_strata, self.n_visits = len(normalisers), 0
        self._run_starts = start_offsets(self._run_sizes)
        self._impacts = (
            IMPACT_UNIT
            * DAMPING_UNIT
            * tf
            // (DAMPING_UNIT * tf + saturation * normalisers[stratum])
        )
        term = segment_ids(list_sizes(rows["tf"]))
        self._cell_starts = np.flatnonzero(is_run_start(term * self.n_strata + stratum))
        self._cell_sizes, self._cell_strata = (
            _sizes_from_offsets(self._cell_starts, len(tf)),
            stratum[self._cell_starts],
        )
        self._term_sizes = np.bincount(term[self._cell_starts])
        self._term_starts = start_offsets(self._term_sizes)

    def _scores(self, cells: np.ndarray, weights: np.ndarray) -> np.ndarray:
        n_runs = self._cell_sizes[cells]
        runs = ranges(self._cell_starts[cells], n_runs)
        contributions = np.repeat(weights, n_runs) * self._impacts[runs]
        sizes = self._run_sizes[runs]
        scores = np.zeros(len(self._doc_ids), np.int64)
        np.add.at(
            scores,
            self._docs[ranges(self._run_starts[runs], sizes)],
            np.repeat(contributions, sizes),
        )
        return scores

    def search(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` documents with a positive score, breaking ties by smaller id.

        Strata are visited in descending order of upper bound, in batches that double in size, until none can reach
        the k-th score. A stratum that can only tie that score is still visited, as it may contain a smaller id.
        """
        cells = ranges(self._term_starts[terms], self._term_sizes[terms])
        weights = np.repeat(weights, self._term_sizes[terms])
        strata = self._cell_strata[cells]
        upper_bounds = np.zeros(self.n_strata, np.int64)
        np.add.at(
            upper_bounds, strata, weights * self._impacts[self._cell_starts[cells]]
        )

        ids = scores = np.zeros(0, np.int64)
        pending = np.argsort(-upper_bounds)
        threshold = 1
        batch_size = INITIAL_VISIT_COUNT
        while len(pending := pending[upper_bounds[pending] >= threshold]):
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 2 * batch_size
            self.n_visits += len(batch)
            in_batch = np.bincount(batch, minlength=self.n_strata)[strata] > 0
            batch_scores = self._scores(cells[in_batch], weights[in_batch])
            candidates = np.flatnonzero(batch_scores >= threshold)
            ids = np.append(ids, self._doc_ids[candidates])
            scores = np.append(scores, batch_scores[candidates])
            top_k = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[top_k], scores[top_k]
            threshold = scores[-1] if len(scores) == k else 1
        return ids, scores
