"""Phrase, proximity and prefix search over (page, word, position) postings."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_max,
    col,
    collect_list,
    concat,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from pressmark.functions import text
from pressmark.functions.columns import let, literal_columns


class QueryToken(NamedTuple):
    """A lowercase token of a search term. It is matched as a prefix if ``is_start`` is set."""

    spelling: str
    is_start: bool

    def matches(self, word: Column) -> Column:
        return (
            word.startswith(self.spelling) if self.is_start else word == self.spelling
        )


def _parse_term(term: str) -> list[QueryToken]:
    *wildcard_segments, remainder = term.split("*")
    tokens = []
    for segment in wildcard_segments:
        *exact_words, prefix = text.term_words(segment)
        tokens += [
            *(QueryToken(word, False) for word in exact_words),
            QueryToken(prefix, True),
        ]
    if not wildcard_segments or any(
        char.isalpha() or char.isdecimal() for char in remainder
    ):
        tokens += [QueryToken(word, False) for word in text.term_words(remainder)]
    return tokens


def _shift_positions(positions: Column, offset: int) -> Column:
    return (
        transform(positions, lambda position: position + offset)
        if offset
        else positions
    )


def _starts(term: str, positions: Mapping[QueryToken, Column]) -> Column:
    """Return a term's sorted start positions by intersecting its tokens' positions, each shifted back by its offset."""
    return reduce(
        array_intersect,
        (
            _shift_positions(positions[token], -offset)
            for offset, token in enumerate(_parse_term(term))
        ),
    )


def _proximity_positions(
    anchors: Column, min_offset: int, max_offset: int, hits: Column
) -> Column:
    """Return the positions ``min_offset`` to ``max_offset`` after any of the sorted anchors, up to the last hit.

    Each anchor skips positions covered by the previous one, so the cost is linear regardless of window size.
    """

    def expand_ranges(bindings: Column) -> Column:
        def expand_anchor(anchor: Column, index: Column) -> Column:
            low = greatest(
                anchor + min_offset,
                get(bindings["marks"], index - 1) + max_offset + 1,
                lit(0),
            )
            high = least(anchor + max_offset, bindings["last_hit"])
            return when(low <= high, sequence(low, high)).otherwise(array())

        return flatten(transform(bindings["marks"], expand_anchor))

    return let(
        struct(anchors.alias("marks"), zeroifnull(array_max(hits)).alias("last_hit")),
        expand_ranges,
    )


@dataclass(frozen=True)
class PositionalQuery:
    """A positional search query. A *term* is one or more consecutive words, and ``forest*`` is a prefix match.

    A hit is a start position of ``term``. If ``near`` is set, one of its terms must occur at most ``within``
    positions before or after the match, without overlapping it. A page matches only if it contains every term in
    ``having`` and none in ``lacking``.
    """

    term: str
    near: Sequence[str] = ()
    within: int = 5
    having: Sequence[str] = ()
    lacking: Sequence[str] = ()

    def __post_init__(self):
        if self.within < 1 or any(
            isinstance(terms, str) for terms in (self.near, self.having, self.lacking)
        ):
            raise ValueError(
                "near, having and lacking are lists of terms, and within is at least 1"
            )

    @classmethod
    def of(cls, query: PositionalQuery | Mapping | str) -> PositionalQuery:
        """Build a query from a term or a mapping of fields. An existing query is returned unchanged."""
        return (
            cls(query)
            if isinstance(query, str)
            else cls(**query) if isinstance(query, Mapping) else query
        )

    @property
    def words(self) -> set[QueryToken]:
        return {
            token
            for term in (self.term, *self.near, *self.having, *self.lacking)
            for token in _parse_term(term)
        }

    def hits(self, positions: Mapping[QueryToken, Column]) -> Column:
        """Return the hit positions for a page, given each token's sorted positions on that page."""
        hits = _starts(self.term, positions)
        if self.near:
            hits = let(
                hits,
                lambda starts: array_intersect(starts, self._reach(starts, positions)),
            )
        for terms, is_required in ((self.having, True), (self.lacking, False)):
            for term in terms:
                hits = when((size(_starts(term, positions)) > 0) == is_required, hits)
        return hits

    def _reach(self, starts: Column, positions: Mapping[QueryToken, Column]) -> Column:
        term_length = len(_parse_term(self.term))
        ranges = []
        for term in self.near:
            anchors = _starts(term, positions)
            near_length = len(_parse_term(term))
            ranges.append(
                _proximity_positions(
                    anchors, 1 - term_length - self.within, -term_length, starts
                )
            )
            ranges.append(
                _proximity_positions(
                    anchors, near_length, near_length - 1 + self.within, starts
                )
            )
        return concat(*ranges)


def find_hits(
    postings: DataFrame,
    page_columns: Sequence[str],
    queries: Mapping[str, PositionalQuery],
) -> DataFrame:
    """Return ``page_columns``, ``search``, ``n_hits`` and ``first_position`` for each query and matching page.

    All queries share one filtered scan and one shuffle. Matching postings are grouped by page, so
    high-frequency words do not cause skew.
    """
    if not queries:
        raise ValueError("there is nothing to search for")
    tokens = sorted({token for query in queries.values() for token in query.words})
    predicates = {
        f"at_{index}": token.matches(col("word")) for index, token in enumerate(tokens)
    }
    position = col("position").cast("bigint")
    position_lists = (
        sort_array(collect_list(when(predicate, position))).alias(name)
        for name, predicate in predicates.items()
    )
    positions_by_page = (
        postings.where(reduce(operator.or_, predicates.values()))
        .groupBy(*page_columns)
        .agg(*position_lists)
    )
    positions = dict(zip(tokens, map(col, predicates)))
    hit_structs = (
        struct(*literal_columns(search=name), query.hits(positions).alias("hits"))
        for name, query in queries.items()
    )
    matches = positions_by_page.select(
        *page_columns, inline(array(*hit_structs))
    ).where("array_size(hits) > 0")
    return matches.selectExpr(
        *page_columns,
        "search",
        "bigint(size(hits)) AS n_hits",
        "array_min(hits) AS first_position",
    )
