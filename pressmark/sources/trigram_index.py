"""A trigram index for substring and regular expression search over a set of texts.

Texts are stored in *blocks* of 64. For each lowercase trigram, the index stores one 64-bit bitmask per block that
marks the texts containing it. A search combines the bitmasks of the literals that a match requires, and runs
Spark's matcher only on the remaining candidates.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    broadcast,
    col,
    explode,
    expr,
    inline,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_count,
    regexp_extract_all,
    replace,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from pressmark.functions.columns import ColumnOrName, literal_columns
from pressmark.functions.required_text import Choice, required_text
from pressmark.operators import bitmaps
from pressmark.operators.joins import union_by_name
from pressmark.scratch import materialize_with_metrics
from pressmark.session import estimate_task_count
from pressmark.sources.tables import table_path, write_tables
from pressmark.sources.versions import Versions

GRAM_SIZE = 3
# The last two n-grams of a text are shorter, so even a short substring at the end is a prefix of some n-gram.
OVERLAPPING_GRAM_PATTERN = f"(?s)(?=(.{{1,{GRAM_SIZE}}}))."
# Approximate number of n-grams sampled from a long search string for the lookup. The matcher verifies the rest.
GRAMS_PER_NEEDLE = 16
# Maximum number of block ids pushed down as a scan filter, which lets Parquet skip the other blocks.
MAX_NAMED_BLOCKS = 10_000
# Maximum number of bitmasks to broadcast. Above this, blocks are hashed into shared bitmasks, as in a Bloom filter.
MAX_MASKS = 2**20
# Each task holds the bitmasks of its texts in memory, and a text adds at most one bitmask per byte.
BYTES_PER_TASK = 2**22
TEXTS_SCHEMA = "table_name string, row_id string, text string, block bigint, bit bigint"
GRAMS_SCHEMA = "gram string, block bigint, bits bigint"


@dataclass(frozen=True)
class TextSearch:
    """A search for either a case-insensitive ``substring`` or a case-sensitive Java regex ``pattern``."""

    substring: str | None = None
    pattern: str | None = None

    def __post_init__(self):
        if bool(self.substring) == bool(self.pattern):
            raise ValueError("a search needs either a substring or a pattern")

    @property
    def required(self) -> list[Choice]:
        return (
            required_text(self.pattern)
            if self.pattern
            else [frozenset([self.substring])]
        )

    def count(self, text: ColumnOrName) -> Column:
        """Count non-overlapping matches, scanning from left to right."""
        if self.pattern:
            return regexp_count(text, lit(self.pattern)).cast("bigint")
        lower_text = lower(text)
        needle = lower(lit(self.substring))
        matched_bytes = octet_length(lower_text) - octet_length(
            replace(lower_text, needle)
        )
        return (matched_bytes / octet_length(needle)).cast("bigint")


Searches = Mapping[str, TextSearch | Mapping[str, str]]


def _parse_searches(searches: Searches) -> dict[str, TextSearch]:
    if not searches:
        raise ValueError("there is nothing to search for")
    return {
        name: TextSearch(**search) if isinstance(search, Mapping) else search
        for name, search in searches.items()
    }


def _fold_case(text: ColumnOrName) -> Column:
    """Lowercase text independently of context, so a substring folds the same way alone as within a text."""
    return replace(
        lower(text),
        lit("\N{GREEK SMALL LETTER FINAL SIGMA}"),
        lit("\N{GREEK SMALL LETTER SIGMA}"),
    )


def _grams_of(needle: str) -> list[str]:
    offsets = range(
        0, max(1, len(needle) - GRAM_SIZE + 1), max(1, len(needle) // GRAMS_PER_NEEDLE)
    )
    return [needle[offset : offset + GRAM_SIZE] for offset in offsets]


def _match_counts(texts: DataFrame, counts: Mapping[str, Column]) -> DataFrame:
    structs = (
        struct(*literal_columns(search=name), count.alias("n_matches"))
        for name, count in counts.items()
    )
    counts_df = texts.select(inline(array(*structs)), "table_name", "row_id").where(
        "n_matches > 0"
    )
    return counts_df.select("search", "table_name", "row_id", "n_matches")


class TrigramIndex:
    """A self-contained trigram index that stores the texts alongside their postings."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._versions = Versions(spark, root)

    def build(self, texts: DataFrame) -> TrigramIndex:
        """Index (table_name, row_id, text) as a new version. Searches use the previous version until it is committed.

        Texts are repartitioned by block, with a partition count based on their total size. Each task builds
        complete bitmasks, so the bitmasks need no shuffle.
        """
        positioned_df = bitmaps.with_bit_positions(
            texts.select("table_name", "row_id", "text")
        ).where("text IS NOT NULL")
        with self._versions.writing() as version:
            stored_df = write_tables(
                self._spark, {"texts": positioned_df}, version.folder
            )["texts"]
            grams = array_distinct(
                regexp_extract_all(_fold_case("text"), lit(OVERLAPPING_GRAM_PATTERN))
            )
            total_bytes = stored_df.agg(F.sum(octet_length("text"))).first()[0] or 0
            blocks_df = stored_df.repartition(
                estimate_task_count(self._spark, total_bytes, BYTES_PER_TASK), "block"
            )
            masks_df = bitmaps.masks(
                blocks_df.select(explode(grams).alias("gram"), "block", "bit"), "gram"
            )
            write_tables(self._spark, {"grams": masks_df}, version.folder)
        return self

    def search(self, searches: Searches) -> DataFrame:
        """Return (search, table_name, row_id, n_matches) for each named search and matching text.

        Patterns with no required literal share a single full scan of the stored texts.
        """
        folder, searches = self._versions.latest().folder, _parse_searches(searches)
        indexed_searches = {
            name: search for name, search in searches.items() if search.required
        }
        results = []
        if full_scan_counts := {
            name: search.count("text")
            for name, search in searches.items()
            if name not in indexed_searches
        }:
            results.append(_match_counts(self._texts(folder), full_scan_counts))
        if indexed_searches:
            counts = {
                name: when(col("may_match")[i], search.count("text"))
                for i, (name, search) in enumerate(indexed_searches.items())
            }
            results.append(
                _match_counts(
                    self._candidates(folder, indexed_searches.values()), counts
                )
            )
        return union_by_name(results)

    def matches(self, pattern: str, width: int = 40) -> DataFrame:
        """Return (table_name, row_id, position, before, matched, after) for each match, numbered from 0 per text.

        ``before`` and ``after`` hold up to ``width`` characters of context, truncated at the adjacent match.
        """
        texts = self.candidates(TextSearch(pattern=pattern))
        parts = regexp_extract_all("text", lit(pattern), 0).alias("found"), split(
            "text", pattern
        ).alias("gaps")
        # split() emits no gap before a zero-length match at the start of the text, so index the gaps from the end.
        gap_sql = "nvl(get(gaps, size(gaps) - size(found) + position {}), '')".format
        match_sql = f"(position, right({gap_sql('- 1')}, {width:d}) AS before, matched, left({gap_sql('')}, {width:d}) AS after)"
        split_df = texts.select("table_name", "row_id", inline(array(struct(*parts))))
        return split_df.selectExpr(
            "table_name",
            "row_id",
            f"inline(transform(found, (matched, position) -> {match_sql}))",
        )

    def candidates(self, search: TextSearch) -> DataFrame:
        """Return the (table_name, row_id, text) rows that the index cannot prune and the search must scan."""
        folder = self._versions.latest().folder
        texts = (
            self._candidates(folder, [search])
            if search.required
            else self._texts(folder)
        )
        return texts.select("table_name", "row_id", "text")

    def _texts(self, folder: str) -> DataFrame:
        return self._spark.read.schema(TEXTS_SCHEMA).parquet(
            table_path(folder, "texts")
        )

    def _candidates(self, folder: str, searches: Iterable[TextSearch]) -> DataFrame:
        """Return the texts that may match any of the searches, with one flag per search in ``may_match``.

        The bitmasks are broadcast to avoid shuffling the texts. Sharing a bitmask between blocks adds false positives.
        """
        required = [search.required for search in searches]
        masks_df, metrics = materialize_with_metrics(
            self._masks(folder, required), blocks=F.count("*")
        )
        texts = self._texts(folder)
        join_key = col("block")
        if metrics["blocks"] <= MAX_NAMED_BLOCKS:
            block_ids_sql = ", ".join(
                f"{row.block}L" for row in masks_df.select("block").collect()
            )
            texts = texts.where(f"block IN ({block_ids_sql or 'NULL'})")
        if metrics["blocks"] * len(required) > MAX_MASKS:
            join_key = pmod(xxhash64("block"), lit(max(1, MAX_MASKS // len(required))))
            merged_masks = array(
                *(bit_or(col("masks")[i]) for i in range(len(required)))
            )
            masks_df = masks_df.groupBy(join_key).agg(merged_masks)
        joined_df = texts.withColumn("slot", join_key).join(
            broadcast(masks_df.toDF("slot", "masks")), "slot"
        )
        may_match = expr("transform(masks, mask -> mask & bit != 0)")
        return joined_df.withColumn("may_match", may_match).where(
            "array_max(may_match)"
        )

    def _masks(self, folder: str, required: list[list[Choice]]) -> DataFrame:
        """Return (block, masks), with one bitmask of candidate texts per search.

        A text is a candidate if, for every choice, it contains all lookup n-grams of at least one alternative.
        """
        needles = sorted(
            {needle for choices in required for choice in choices for needle in choice}
        )
        # Case-fold the search strings in Spark too, since Python may use a different Unicode version.
        folded_needles = (
            self._spark.range(1, numPartitions=1)
            .select(transform(lit(needles), _fold_case))
            .first()[0]
        )
        grams_by_needle = dict(zip(needles, map(_grams_of, folded_needles)))
        gram_col = col("gram")
        query_grams = sorted(
            {gram for grams in grams_by_needle.values() for gram in grams}
        )
        alias_by_gram = {gram: f"having_{i}" for i, gram in enumerate(query_grams)}

        def build_mask_sql(choices: list[Choice]) -> str:
            alternatives = (
                (
                    " & ".join(map(alias_by_gram.get, grams_by_needle[needle]))
                    for needle in choice
                )
                for choice in choices
            )
            return " & ".join(f"({' | '.join(exprs)})" for exprs in alternatives)

        prefix_filters = (
            gram_col.startswith(gram) for gram in query_grams if len(gram) < GRAM_SIZE
        )
        postings_df = self._spark.read.schema(GRAMS_SCHEMA).parquet(
            table_path(folder, "grams")
        )
        postings_df = postings_df.where(
            reduce(operator.or_, prefix_filters, gram_col.isin(query_grams))
        )
        blocks_df = bitmaps.union_bitmaps(
            postings_df,
            {name: gram_col.startswith(gram) for gram, name in alias_by_gram.items()},
        )
        masks_df = blocks_df.selectExpr(
            "block", f"array({', '.join(map(build_mask_sql, required))}) AS masks"
        )
        return masks_df.where("exists(masks, mask -> mask != 0)")
