"""Fuzzy join on Levenshtein distance, without comparing all pairs.

Each text gets a few *signatures* (blocking keys), such that two texts within the maximum distance share at least one.
Only texts of similar length that share a signature become candidate pairs, which are then verified by edit distance.

Signatures are chosen by prefix filtering. An edit changes at most three of a text's trigrams, all overlapping. With
trigrams sorted rarest first, the signatures are the shortest prefix containing ``max_distance + 1`` non-overlapping
trigrams, which must include the first trigram shared with any match. A *hot* signature is split by the second shared
trigram, which is among the first ``3 * max_distance + 2``. A pair is emitted only for its first shared signature, so
no shuffle is needed to deduplicate it.

Any ordering finds all pairs, as long as all texts use the same one. Frequencies are therefore approximated with a
fixed number of counters, and signatures are selected row by row, without shuffling the trigrams.

Texts too short to guarantee two shared trigrams use their deletion neighbourhood as signatures instead. So do texts
whose signature is still hot after splitting, such as names generated from one template. Deletions produce many more
signatures, but only near neighbours share one, so the cost stays proportional to the number of texts and matches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    length,
    levenshtein,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_extract_all,
    shiftleft,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from pressmark.functions.columns import literal_columns, evaluate_once, quoted
from pressmark.operators.joins import (
    lookup,
    broadcast_if_small,
    salted_join,
    union_by_name,
)
from pressmark.scratch import materialize, reopen_in_session
from pressmark.session import session_with_overrides, estimate_task_count

NGRAM_SIZE = 3
PADDING = " " * (NGRAM_SIZE - 1)
# Above CROWD texts of USUAL_LENGTH per signature, deletion signatures are cheaper than scanning all parity masks.
CROWD, USUAL_LENGTH = 20_000, 32
# Bit width of trigram hash codes, and number of frequency counters. Collisions in either do not affect results.
CODE_BITS, COUNTERS = 31, 2**15
SIGNATURES_PER_TASK = 2**18
# A stored text expands tenfold into its signatures, so a task reading a default-sized input split would spill.
SMALL_SPLITS_CONF = {
    "spark.sql.files.maxRecordsPerFile": "65536",
    "spark.sql.files.maxPartitionBytes": "8m",
}
TERMS_PER_BATCH = 128
COMPARISON_COLUMNS = ("scope", "text", "size", "parity")


def _trigrams() -> Column:
    padded = concat(lit(PADDING), "text", lit(PADDING))
    return regexp_extract_all(padded, lit(f"(?s)(?=(.{{{NGRAM_SIZE}}}))."))


def _trigram_frequency_keys(texts: DataFrame, stride: int) -> Column:
    """Build a sort key per trigram: its frequency in ``texts``, then its hash code. Codes are ``stride`` apart."""

    def hash_trigram(trigram: Column) -> Column:
        return pmod(F.hash("scope", trigram), 2**CODE_BITS // stride)

    trigrams = texts.select("scope", explode(_trigrams()).alias("gram"))
    frequencies = dict(
        trigrams.groupBy(hash_trigram(col("gram")) % COUNTERS).count().collect()
    )
    # Pass the counts as one string literal, since a list would create one expression per counter.
    counts = split(
        lit(",".join(str(frequencies.get(i, 0)) for i in range(COUNTERS))), ","
    ).cast("array<bigint>")
    hashes = transform(_trigrams(), hash_trigram)
    return transform(
        hashes, lambda h: shiftleft(counts[h % COUNTERS], CODE_BITS) + h * stride
    )


def _with_signatures(texts: DataFrame, max_distance: int) -> DataFrame:
    """Add the codes of each text's ``rarest`` trigrams. At least one of the first ``n_signatures`` survives the edits.

    Repeated trigrams get consecutive codes, since matching texts must share two codes.
    """
    prefix_length = NGRAM_SIZE * max_distance + 2
    starts_sql = "slice(starts, 1, n)"
    for _ in range(max_distance):
        starts_sql = f"transform(array({starts_sql}), rest -> filter(rest, it -> it >= array_min(rest) + {NGRAM_SIZE}))[0]"
    short_prefixes_sql = f"filter(sequence({max_distance + 1}, {NGRAM_SIZE * max_distance}), n -> size({starts_sql}) = 0)"
    codes_sql = f"transform(ranked, (it, at) -> int(pmod(it, {2**CODE_BITS}) + at + 1 - array_position(ranked, it)))"
    return (
        texts.withColumn(
            "rarities", evaluate_once(_trigram_frequency_keys(texts, prefix_length))
        )
        .withColumn(
            "ranked", evaluate_once(F.slice(sort_array("rarities"), 1, prefix_length))
        )
        .withColumn(
            "starts",
            evaluate_once(
                expr("transform(ranked, it -> array_position(rarities, it))")
            ),
        )
        .selectExpr(
            *texts.columns,
            f"{codes_sql} AS rarest",
            f"{max_distance + 1} + size({short_prefixes_sql}) AS n_signatures",
        )
    )


def _build_profiles(
    terms: DataFrame, candidates: DataFrame, by: Sequence[str], max_distance: int
) -> DataFrame:
    """Return each distinct (by, text) from either input with ``is_term``, ``is_candidate`` and its ``rarest`` trigrams.

    The result belongs to a session configured with ``SMALL_SPLITS_CONF``. ``scope`` is the hash of ``by``.
    ``parity`` is a bitmask of the character hash classes with an odd count. An edit flips at most two bits.
    """

    def prepare_side(df: DataFrame, column: str, is_term: bool) -> DataFrame:
        scope = struct(lit(0).alias("_all"), *map(quoted, by)).alias("by")
        return df.select(
            scope, col(column).alias("text"), *literal_columns(is_term=is_term)
        ).where("text IS NOT NULL")

    grouped = (
        prepare_side(terms, "term", True)
        .union(prepare_side(candidates, "candidate", False))
        .groupBy("by", "text")
    )
    texts = grouped.agg(
        F.max("is_term").alias("is_term"), (~F.min("is_term")).alias("is_candidate")
    )
    parity = expr(
        "aggregate(split(text, ''), 0L, (bits, it) -> bits ^ shiftleft(bigint(it != ''), hash(it)))"
    )
    profile_cols = {
        "id": monotonically_increasing_id(),
        "size": length("text"),
        "parity": parity,
    }
    # Texts are expensive to process relative to their size, so set the partition count to prevent AQE coalescing.
    tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    scoped = texts.repartition(tasks, "text").withColumn(
        "scope", xxhash64(to_json("by"))
    )
    texts = reopen_in_session(
        materialize(scoped),
        session_with_overrides(texts.sparkSession, SMALL_SPLITS_CONF),
    )
    return materialize(_with_signatures(texts, max_distance).withColumns(profile_cols))


def _deletion_signatures_sql(max_distance: int) -> str:
    variants_sql = "array(text)"
    for _ in range(max_distance):
        delete_char_sql = "transform(sequence(0, length(rest)), cut -> left(rest, cut) || substr(rest, cut + 2))"
        variants_sql = f"array_distinct(flatten(transform({variants_sql}, rest -> {delete_char_sql})))"
    return f"transform({variants_sql}, rest -> xxhash64(scope, rest))"


def _bucket_by_trigram(profiles: DataFrame, max_distance: int) -> DataFrame:
    """Explode sufficiently long texts to one row per ``bucket``, which combines a signature and a length band.

    ``earlier`` holds the text's other trigrams that sort before the signature's last trigram.
    """
    band_width = 2 * max_distance + 1
    long_texts = profiles.where(col("size") > (NGRAM_SIZE - 1) * max_distance)
    own_band_sql = f"(size + {max_distance}) DIV {band_width}"
    # The lengths of a term's possible matches span at most two bands.
    match_bands_sql = (
        f"sequence(size DIV {band_width}, (size + {2 * max_distance}) DIV {band_width})"
    )
    banded = long_texts.selectExpr(
        "*", f"explode(IF(is_term, {match_bands_sql}, array({own_band_sql}))) AS band"
    )
    bucket_cols = {
        "bucket": expr("shiftleft(band, 32) + gram"),
        "earlier": expr("slice(rarest, 1, place)"),
        "is_candidate": expr(f"is_candidate AND band = {own_band_sql}"),
    }
    return banded.selectExpr(
        "*", "posexplode(slice(rarest, 1, n_signatures)) AS (place, gram)"
    ).withColumns(bucket_cols)


def _bucket_by_trigram_pair(bucketed: DataFrame) -> DataFrame:
    pairs = bucketed.selectExpr(
        "*", "posexplode(rarest) AS (next_place, next_gram)"
    ).where("next_place > place")
    earlier = expr("array_remove(slice(rarest, 1, next_place), gram)")
    return pairs.withColumns(
        {"bucket": xxhash64("bucket", "next_gram"), "earlier": earlier}
    ).select(bucketed.columns)


def _split_hot_buckets(
    bucketed: DataFrame, crowd: int, threshold_factor: Column
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into those in regular buckets and those in hot buckets (``None`` if no bucket is hot).

    A bucket is hot if its term and candidate counts both exceed ``threshold_factor * crowd``. Regular buckets get the
    ``height`` and ``width`` of a grid whose tiles hold at most about ``crowd`` terms and ``crowd`` candidates.
    """
    n_terms = count_if("is_term")
    n_candidates = count_if("is_candidate")
    bucket_stats = bucketed.groupBy("bucket").agg(
        greatest(ceil(n_terms / crowd), lit(1)).alias("height"),
        greatest(ceil(n_candidates / crowd), lit(1)).alias("width"),
        (least(n_terms, n_candidates) > crowd * threshold_factor).alias("is_crowded"),
    )
    large_buckets = broadcast_if_small(bucket_stats.where("height > 1 OR width > 1"))
    default_stats = {"height": 1, "width": 1, "is_crowded": False}
    if large_buckets.isEmpty():
        return bucketed.select("*", *literal_columns(**default_stats)), None
    with_stats = lookup(bucketed, large_buckets, "bucket").fillna(default_stats)
    hot_rows = (
        None
        if large_buckets.where("is_crowded").isEmpty()
        else with_stats.where("is_crowded").select(bucketed.columns)
    )
    return with_stats.where("NOT is_crowded"), hot_rows


def _build_tiles(bucketed: DataFrame, carried: Sequence[str], tasks: int) -> DataFrame:
    """Aggregate to one row per tile, with arrays of its ``terms``, ``candidates`` and candidate ``parities``."""
    row_sql = "pmod(xxhash64(id), height)"
    column_sql = "pmod(xxhash64(id), width)"
    tiles_sql = f"""array_union(IF(is_term, sequence({row_sql} * width, ({row_sql} + 1) * width - 1), array()),
                            IF(is_candidate, sequence({column_sql}, height * width - 1, width), array()))"""
    tiled = bucketed.selectExpr("*", f"explode({tiles_sql}) AS tile").selectExpr(
        "bucket",
        "tile",
        f"is_term AND tile DIV width = {row_sql} AS is_term",
        f"is_candidate AND tile % width = {column_sql} AS is_candidate",
        "id",
        *carried,
    )
    terms = collect_list(when(col("is_term"), struct("id", *carried)))
    candidates = collect_list(when(col("is_candidate"), struct(*carried)))
    grouped = tiled.repartition(tasks, "bucket", "tile").groupBy("bucket", "tile")
    return grouped.agg(
        terms.alias("terms"),
        candidates.alias("candidates"),
        candidates["parity"].alias("parities"),
    )


def _trigram_candidate_pairs(
    bucketed: DataFrame, max_distance: int, tasks: int
) -> DataFrame:
    """Pair each term once with every candidate of similar parity in its buckets, unless both use deletion signatures."""
    carried = (*COMPARISON_COLUMNS, "earlier", "has_deletions")
    # Spark buffers all rows generated from one input row, so explode a tile's terms in batches.
    batches_sql = f"transform(sequence(0, size(terms), {TERMS_PER_BATCH}), at -> slice(terms, at + 1, {TERMS_PER_BATCH}))"
    candidate_cols = inline(array(get("candidates", "place"))).alias(
        *(f"other_{name}" for name in carried)
    )
    return (
        _build_tiles(bucketed, carried, tasks)
        .selectExpr(f"explode({batches_sql}) AS terms", "candidates", "parities")
        .selectExpr("inline(terms)", "candidates", "parities")
        .selectExpr("*", "posexplode(parities) AS (place, scanned)")
        .where(f"bit_count(parity ^ scanned) <= {2 * max_distance}")
        .select("id", *carried, candidate_cols)
        .where(
            "NOT (has_deletions AND other_has_deletions) AND NOT arrays_overlap(earlier, other_earlier)"
        )
    )


def _deletion_candidate_pairs(profiles: DataFrame, max_distance: int) -> DataFrame:
    """Join terms to candidates on deletion signatures. A pair appears once per shared signature."""
    signatures = profiles.selectExpr(
        "*", f"explode({_deletion_signatures_sql(max_distance)}) AS bucket"
    )
    candidates = signatures.where("is_candidate").selectExpr(
        "bucket", *(f"{name} AS other_{name}" for name in COMPARISON_COLUMNS)
    )
    return salted_join(
        signatures.where("is_term").select("bucket", "id", *COMPARISON_COLUMNS),
        candidates,
        "bucket",
    )


def _filter_by_edit_distance(
    candidate_pairs: DataFrame, max_distance: int
) -> DataFrame:
    prefiltered = candidate_pairs.where(
        f"""bit_count(parity ^ other_parity) + abs(size - other_size) <= {2 * max_distance}
            AND abs(size - other_size) <= {max_distance} AND text != other_text AND scope = other_scope"""
    )
    scored = prefiltered.withColumn(
        "distance", evaluate_once(levenshtein("text", "other_text", max_distance))
    )
    return scored.where("distance > 0").select("id", "other_text", "distance")


def _find_similar_pairs(
    profiles: DataFrame, max_distance: int, crowd: int
) -> DataFrame:
    """Return (id, other_text, distance) for each term and non-identical candidate within ``max_distance``.

    Any two matching texts are either both short enough for deletion signatures or both long enough for trigrams.
    """
    spark = profiles.sparkSession
    has_deletions = col("size") <= NGRAM_SIZE * max_distance
    tasks = estimate_task_count(
        spark, profiles.count() * (NGRAM_SIZE * max_distance + 1), SIGNATURES_PER_TASK
    )
    regular_rows, hot_rows = _split_hot_buckets(
        _bucket_by_trigram(profiles, max_distance), crowd, lit(1)
    )
    if hot_rows is not None:
        threshold_factor = F.pow(
            greatest(F.max("size") / USUAL_LENGTH, lit(1)), max_distance
        )
        rebucketed_rows, hot_rows = _split_hot_buckets(
            _bucket_by_trigram_pair(hot_rows), crowd, threshold_factor
        )
        regular_rows = union_by_name([regular_rows, rebucketed_rows])
    if hot_rows is None:
        deletion_profiles = profiles.where(has_deletions)
    else:
        hot_ids = broadcast_if_small(
            hot_rows.select("id", *literal_columns(in_crowd=True)).distinct()
        )
        regular_rows = lookup(regular_rows, hot_ids, "id")
        has_deletions = has_deletions | isnotnull("in_crowd")
        deletion_profiles = (
            lookup(profiles, hot_ids, "id")
            .where(has_deletions)
            .repartition(tasks, "id")
        )
    trigram_candidates = _trigram_candidate_pairs(
        regular_rows.withColumn("has_deletions", has_deletions), max_distance, tasks
    )
    return _filter_by_edit_distance(trigram_candidates, max_distance).union(
        _filter_by_edit_distance(
            _deletion_candidate_pairs(deletion_profiles, max_distance), max_distance
        ).distinct()
    )


class FuzzyMatcher:
    """Match each ``term`` to the ``candidate`` texts at an edit distance of 1 to ``distance``.

    An edit inserts, deletes or replaces one code point, and texts are not normalised. Only rows with equal ``by``
    columns are compared, using null-safe equality. Null texts are dropped and repeated texts are deduplicated.
    ``crowd`` is the hot bucket threshold and only affects performance.
    """

    def __init__(
        self,
        terms: DataFrame,
        candidates: DataFrame,
        distance: int = 2,
        by: Sequence[str] = (),
        crowd: int = CROWD,
    ):
        if distance < 1:
            raise ValueError("the greatest distance must be at least 1")
        profiles = _build_profiles(terms, candidates, by, distance)
        group_cols = (col("by")[name].alias(name) for name in by)
        reopened_profiles = reopen_in_session(profiles, terms.sparkSession)
        self._terms = reopened_profiles.where("is_term").select(
            col("id").alias("_id"), *group_cols, col("text").alias("term")
        )
        self._pairs = _find_similar_pairs(profiles, distance, crowd).toDF(
            "_id", "candidate", "distance"
        )

    def pairs(self) -> DataFrame:
        """Return the ``by`` columns and (term, candidate, distance) for every matching pair."""
        return self._terms.join(self._pairs, "_id").drop("_id")

    def closest(self) -> DataFrame:
        """Return the ``by`` columns and (term, closest, distance, n_close) per term, breaking ties lexicographically."""
        nearest = expr("min((distance, candidate)) AS nearest")
        best_matches = self._pairs.groupBy("_id").agg(
            nearest, count("*").alias("n_close")
        )
        return self._terms.join(best_matches, "_id", "left").select(
            *map(quoted, self._terms.columns[1:]),
            expr("nearest.candidate AS closest"),
            "nearest.distance",
            zeroifnull("n_close").alias("n_close"),
        )
