"""Detect benchmark passages in training documents with spaced seeds, using only SQL expressions.

A *mask* such as ``110101`` hashes the words at its ones and ignores those at its zeros, so the hash, a
*seed*, is unaffected by substitutions at the zeros (Ma, Tromp and Li, "PatternHunter", 2002). Documents and
benchmark items are joined on their seeds, and each hit is verified by comparing the surrounding words.

A seed from a template shared by many items would require a comparison with each of them. Hits on such a *hot* seed
are instead rehashed under every full-window mask, so a match needs no further verification.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_remove,
    array_repeat,
    array_sort,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    element_at,
    explode,
    expr,
    get,
    getbit,
    isnotnull,
    least,
    lit,
    lower,
    pmod,
    regexp_replace,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from pressmark.errors import IntegrityError
from pressmark.functions.columns import evaluate_once
from pressmark.operators.joins import salted_join, with_group_totals
from pressmark.scratch import materialize, materialize_with_metrics

NON_WORD_PATTERN = r"[^\p{L}\p{N}\p{M}]+"
# Thai, Lao, Myanmar, Khmer, kana and Han are written without spaces, so each character is treated as a word.
UNSPACED_SCRIPT_PATTERN = (
    r"[\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}"
    r"\x{F900}-\x{FAFF}\x{FF66}-\x{FF9F}\x{20000}-\x{323AF}]\p{M}*+"
)
# An item found in at most this many documents is never treated as a common phrase, however small the corpus is.
FEW_TEXTS = 20


@dataclass(frozen=True)
class SpacedSeeds:
    """Matching settings. An overlap is ``window`` consecutive words with at most ``substitutions`` mismatches.

    The masks are validated to detect every such overlap. A benchmark item shorter than the window, however short,
    must match in full. If it has at least ``tolerant_from`` words, one substitution is allowed.
    A seed is hot if more than ``crowd`` distinct passages share it. This threshold never affects the result.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("11110011", "11010111")
    crowd: int = 256
    tolerant_from: int = 8

    def __post_init__(self) -> None:
        if self.tolerant_from < 2:
            raise ValueError(
                "an item needs at least two words for one of them to differ"
            )
        if len({len(mask) for mask in self.masks}) != 1 or any(
            set(mask) - {"0"} != {"1"} for mask in self.masks
        ):
            raise ValueError("masks must be strings of 0 and 1, all of one length")
        mask_offsets = [self.kept_places(mask) for mask in self.masks]
        placements = [
            {shift + pos for pos in offsets}
            for offsets in mask_offsets
            for shift in range(self.margin + 1)
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(positions.isdisjoint(substituted) for positions in placements):
                raise ValueError(
                    f"the masks miss a window with substitutions at {substituted}"
                )

    @property
    def span(self) -> int:
        return len(self.masks[0])

    @property
    def margin(self) -> int:
        """The maximum number of words that a window can extend beyond a seed it contains."""
        return self.window - self.span

    @property
    def widths(self) -> range:
        """The possible overlap widths, in words."""
        return range(1, self.window + 1)

    def allowed(self, width: int) -> int:
        """Return the number of substitutions allowed in an overlap of the given width."""
        return (
            self.substitutions
            if width == self.window
            else min(self.substitutions, int(width >= self.tolerant_from))
        )

    def masks_for(self, width: int) -> tuple[str, ...]:
        """Return masks that detect every overlap of this width. One substitution leaves one of two blocks intact."""
        if width == self.window:
            return self.masks
        block_size = self.tolerant_from // 2
        return (
            ("1" * block_size, "0" * block_size + "1" * block_size)
            if self.allowed(width)
            else ("1" * width,)
        )

    @staticmethod
    def kept_places(mask: str) -> list[int]:
        return [pos for pos, bit in enumerate(mask) if bit == "1"]


def _row_hash() -> Column:
    return xxhash64("doc_id", "text").alias("mark")


def _generate_seeds(
    texts: DataFrame, key: Column, masks: Mapping[str, Column], seeds: SpacedSeeds
) -> DataFrame:
    """Return (key, words, n_words, at, seed) for every position and mask. ``words`` is null-padded at both ends.

    ``masks`` maps each mask to a condition. The seed is null where the condition does not hold.
    """
    padding = array_repeat(lit(None).cast("bigint"), seeds.margin)
    spaced = regexp_replace(lower("text"), UNSPACED_SCRIPT_PATTERN, " $0 ")
    word_hashes = transform(
        array_remove(split(spaced, NON_WORD_PATTERN), ""), lambda word: xxhash64(word)
    )
    padded = texts.select(
        key.alias("key"),
        evaluate_once(concat(padding, word_hashes, padding)).alias("words"),
    )
    n_words = F.size("words") - 2 * seeds.margin
    min_span = min(map(len, masks))
    positions = padded.where(n_words >= min_span).withColumn(
        "at", explode(sequence(lit(0), n_words - min_span))
    )

    def compute_seed(mask: str) -> Column:
        selected_words = (
            get("words", col("at") + (seeds.margin + pos))
            for pos in seeds.kept_places(mask)
        )
        return when(masks[mask], xxhash64(lit(int(f"1{mask}", 2)), *selected_words))

    return positions.withColumn("n_words", n_words).withColumn(
        "seed", explode(array(*map(compute_seed, masks)))
    )


def _item_seeds(benchmark: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Generate seeds for each benchmark item. Items that must match in full are seeded only at their first word."""
    width = least("n_words", lit(seeds.window))
    widths_by_mask = {}
    for size in seeds.widths:
        for mask in seeds.masks_for(size):
            widths_by_mask.setdefault(mask, []).append(size)
    is_needed = (width == seeds.window) | (col("at") == 0)
    masks = {
        mask: width.isin(sizes) & is_needed for mask, sizes in widths_by_mask.items()
    }
    return _generate_seeds(benchmark, col("item_id"), masks, seeds).where(
        "seed IS NOT NULL"
    )


def _document_seeds(
    docs: DataFrame, widths: Iterable[int], seeds: SpacedSeeds
) -> DataFrame:
    """Generate seeds for each document, using only the masks needed for the given overlap widths."""
    return _generate_seeds(
        docs,
        _row_hash(),
        {mask: lit(True) for width in widths for mask in seeds.masks_for(width)},
        seeds,
    )


def _context_words(seeds: SpacedSeeds) -> Column:
    return F.slice("words", col("at") + 1, seeds.span + 2 * seeds.margin)


def _apply_bloom_filter(
    doc_seeds: DataFrame, seed_index: DataFrame, bloom_slots: int
) -> DataFrame:
    """Keep rows whose seed may be in ``seed_index``, using a Bloom filter of at most ``bloom_slots`` 64-bit rows."""
    slot = pmod("seed", lit(bloom_slots))
    bits = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftrightunsigned(seed, {shift}) & 63))"
            for shift in (46, 52, 58)
        )
    )
    bloom = seed_index.groupBy(slot.alias("slot")).agg(bit_or(bits).alias("set_bits"))
    return doc_seeds.join(
        broadcast(bloom),
        (slot == col("slot")) & (col("set_bits").bitwiseAND(bits) == bits),
    )


def _overlapping_windows(hits: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Return (mark, item_id, start, stop) for the matching windows around each hit, as word offsets in the document."""
    width = least("item_words", lit(seeds.window))
    max_mismatches = element_at(
        lit([seeds.allowed(size) for size in seeds.widths]), width
    )
    mismatches = zip_with(
        "around",
        "item_around",
        lambda doc_word, item_word: (doc_word != item_word).cast("int"),
    )

    def is_match(shift: Column) -> Column:
        return (
            aggregate(
                F.slice("differs", shift + 1, width), lit(0), lambda acc, x: acc + x
            )
            <= max_mismatches
        )

    shifts = F.filter(sequence(lit(0), lit(seeds.margin)), is_match)
    matches = hits.withColumn("differs", evaluate_once(mismatches)).withColumn(
        "shift", explode(shifts)
    )
    start = col("at") + col("shift") - seeds.margin
    return matches.select(
        "mark", "item_id", start.alias("start"), (start + width).alias("stop")
    )


def _window_keys(
    df: DataFrame, context: str, widths: Column, seeds: SpacedSeeds
) -> DataFrame:
    """Add ``shift``, ``width`` and ``key`` for each window in the ``context`` column and each set of ignored positions.

    Two windows share a key if and only if they match. Each key ignores as many words as may differ at its width.
    """

    def build_ignore_masks(width: int) -> Column:
        ignorable = combinations(range(width), seeds.allowed(width))
        return lit(
            [sum(1 << pos for pos in positions) for positions in ignorable]
        ).cast("array<bigint>")

    shifted = df.withColumn("shift", explode(sequence(lit(0), lit(seeds.margin))))
    sized = shifted.withColumn("width", explode(widths))
    windows = sized.withColumn(
        "window",
        evaluate_once(array_compact(F.slice(context, col("shift") + 1, col("width")))),
    )
    ignore_masks = element_at(
        array(*map(build_ignore_masks, seeds.widths)), col("width")
    )
    masked = windows.where("size(window) = width").withColumn(
        "ignored", explode(ignore_masks)
    )
    selected_words = F.filter("window", lambda _, pos: getbit("ignored", pos) == 0)
    return masked.withColumn("key", xxhash64("ignored", selected_words))


def _hot_seed_windows(
    candidates: DataFrame, hot_seeds: DataFrame, widths: list[int], seeds: SpacedSeeds
) -> DataFrame:
    """Match like :func:`_overlapping_windows`, at a constant cost per hit however many passages share its seed."""
    item_keys = _window_keys(hot_seeds, "item_around", array("item_words"), seeds)
    hits = salted_join(candidates, hot_seeds.select("seed").distinct(), "seed")
    doc_keys = _window_keys(hits, "around", lit(widths), seeds)
    start = col("at") + col("shift") - seeds.margin
    doc_windows = doc_keys.select(
        "mark", "key", start.alias("start"), (start + col("width")).alias("stop")
    )
    return salted_join(
        doc_windows,
        item_keys.groupBy("key").agg(F.min("item_id").alias("item_id")),
        "key",
    ).drop("key")


def _find_overlap_windows(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds, bloom_slots: int
) -> tuple[DataFrame, list[int]]:
    """Return (mark, item_id, start, stop) for every overlap, and the possible overlap widths for this benchmark."""
    item_seeds = _item_seeds(benchmark, seeds)
    passage = (
        _context_words(seeds).alias("item_around"),
        least("n_words", lit(seeds.window)).alias("item_words"),
    )
    passages = item_seeds.groupBy("seed", *passage).agg(F.min("key").alias("item_id"))
    flagged = with_group_totals(passages, "seed", is_crowded=count("*") > seeds.crowd)
    width_bits = expr("nvl(bit_or(shiftleft(1L, item_words)), 0)")
    seed_index, metrics = materialize_with_metrics(
        flagged, crowded=count_if("is_crowded"), widths=width_bits
    )
    widths = [width for width in seeds.widths if metrics["widths"] >> width & 1] or [
        seeds.window
    ]

    candidates = _apply_bloom_filter(
        _document_seeds(docs, widths, seeds), seed_index, bloom_slots
    )
    candidates = materialize(
        candidates.select(
            col("key").alias("mark"),
            "at",
            "seed",
            _context_words(seeds).alias("around"),
        )
    )
    windows = _overlapping_windows(
        salted_join(candidates, seed_index.where("NOT is_crowded"), "seed"), seeds
    )
    if metrics["crowded"]:
        windows = windows.unionByName(
            _hot_seed_windows(candidates, seed_index.where("is_crowded"), widths, seeds)
        )
    return windows, widths


def _reach(windows: DataFrame) -> DataFrame:
    width = F.max(col("stop") - col("start")).alias("width")
    return windows.groupBy("item_id").agg(width, count_distinct("mark").alias("n_docs"))


def _aggregate_overlaps(windows: DataFrame) -> DataFrame:
    """Return (mark, item_ids, n_windows, first_word, last_word) for each contaminated row."""
    deduplicated = windows.groupBy("mark", "start").agg(
        F.min("item_id").alias("item_id"), F.max("stop").alias("stop")
    )
    return deduplicated.groupBy("mark").agg(
        array_sort(collect_set("item_id")).alias("item_ids"),
        count("*").alias("n_windows"),
        F.min("start").alias("first_word"),
        (F.max("stop") - 1).alias("last_word"),
    )


def find_benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    bloom_slots: int = 2**21,
) -> DataFrame:
    """Check each row of ``docs`` (doc_id, text) for overlaps with the items in ``benchmark`` (item_id, text).

    Returns ``doc_id``, ``contaminated``, the overlap count ``n_windows``, ``item_ids`` (the smallest matching id
    per window), and the zero-based ``first_word`` and ``last_word`` of the overlaps, which are null for a clean row.
    Words are lowercased runs of letters and digits, so matching ignores case, punctuation and spacing.
    In scripts without spaces, each character is a word. Every item with at least one word is used, so an item that
    is just a common phrase flags all documents containing it; use :func:`count_documents_per_item` to find these.

    A Bloom filter is applied to the seeds map-side, so only likely hits are shuffled. ``bloom_slots`` bounds
    the filter's size; keep it above a tenth of the benchmark's word count. It never affects the result.

    Null and empty texts on either side match nothing, and long texts are searched in full. Each row is evaluated on
    its own text, even with null ids or duplicate rows. An item with a null id is matched but not listed. Other
    columns are ignored. An empty benchmark leaves all rows clean, and empty ``docs`` give an empty result.
    """
    overlaps = _aggregate_overlaps(
        _find_overlap_windows(docs, benchmark, seeds, bloom_slots)[0]
    )
    return salted_join(
        materialize(docs.select("doc_id", _row_hash())), overlaps, "mark", "left"
    ).select(
        "doc_id",
        isnotnull("n_windows").alias("contaminated"),
        coalesce("n_windows", lit(0)).alias("n_windows"),
        coalesce("item_ids", array()).alias("item_ids"),
        "first_word",
        "last_word",
    )


def count_documents_per_item(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    bloom_slots: int = 2**21,
) -> DataFrame:
    """Return (item_id, width, n_docs) for each matched item: its overlap width in words and distinct document count.

    A passage shared by several items is attributed to the smallest item id.
    """
    return _reach(_find_overlap_windows(docs, benchmark, seeds, bloom_slots)[0])


def remove_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    bloom_slots: int = 2**21,
    max_share: float = 0.01,
) -> DataFrame:
    """Return the rows that :func:`find_benchmark_overlaps` reports as clean, with all their columns.

    An item that is too short to allow a substitution and occurs in over ``max_share`` of the rows is a common phrase
    rather than a leak. It raises ``IntegrityError`` so that it cannot silently remove a large part of the corpus.
    """
    windows, widths = _find_overlap_windows(docs, benchmark, seeds, bloom_slots)
    if widths[0] < seeds.tolerant_from:
        windows = materialize(windows)
        max_docs = max(FEW_TEXTS, max_share * docs.count())
        if (
            common := _reach(windows)
            .where(f"width < {seeds.tolerant_from} AND n_docs > {max_docs}")
            .take(FEW_TEXTS)
        ):
            raise IntegrityError(
                f"these benchmark items are common phrases; remove them or raise max_share: {common}"
            )
    overlaps = _aggregate_overlaps(windows).select("mark", "n_windows")
    with_overlaps = salted_join(
        docs.select(struct("*").alias("row"), _row_hash()), overlaps, "mark", "left"
    )
    return with_overlaps.where("n_windows IS NULL").select("row.*")
