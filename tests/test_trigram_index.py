"""Tests that compare trigram index searches with a full scan. All texts are synthetic."""

import random
import re

import pytest
from pyspark.sql.functions import lit, regexp_count
from pressmark.plans.search.jobs import (
    find_mentions,
    matches_in_context,
    search_catalogue_patterns,
    search_patterns,
)
from pressmark.sources import trigram_index
from pressmark.sources.trigram_index import TextSearch, TrigramIndex
from tests.support import sort_rows, physical_plan, collect_tuples

TEXT_FRAGMENTS = [
    "rain",
    "de",
    "forest",
    "Forest",
    " cover",
    "m²",
    "ΟΔΟΣ",
    "Α",
    "İ",
    "ſ",
    "\U0001f332",
    "a.b",
    "\n",
    " ",
    "7",
]
SUBSTRINGS = [
    "FOREST cover",
    "m²",
    "7",
    "t ",
    "οδοσ",
    "ΟΔΟΣ",
    "i",
    "\U0001f332",
    "\U0001f332de",
    ".",
    "a*b",
    "7" * 70,
]
PATTERNS = [
    "(rain|de)forest[a-z]*",
    r"\p{Lu}{5,}",
    "[Ff]orest( cover)?$",
    "Σ",
    "(?i)RAINDE",
    "(?iu)SDE",
    "(?x)r a i n",
]
PATTERNS += [
    r"\Qa.b\E+7",
    "(?<!rain)forest(?=de)",
    r"(de)\1",
    "7?|x",
    "[a-z&&[^e]]in",
    r"\x{1F332}{2}",
    r"m²\n|zzz",
]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 7))) for _ in range(600)
    ]
    return [*random_texts, None, "7", "7", "7" * 200_000 + "needle in a haystack"]


@pytest.fixture(scope="module")
def index(spark, texts, tmp_path_factory) -> str:
    index_dir = str(tmp_path_factory.mktemp("trigrams"))
    rows = [("notes", str(key), text) for key, text in enumerate(texts)]
    TrigramIndex(spark, index_dir).build(
        spark.createDataFrame(rows, "table_name string, row_id string, text string")
    )
    return index_dir


@pytest.mark.parametrize("max_masks", [trigram_index.MAX_MASKS, 3 * len(SUBSTRINGS)])
def test_substrings_of_any_length_match_case_insensitively(
    spark, texts, index, monkeypatch, max_masks
):
    monkeypatch.setattr(trigram_index, "MAX_MASKS", max_masks)
    actual = collect_tuples(
        search_patterns(
            spark,
            index,
            {substring: {"substring": substring} for substring in SUBSTRINGS},
        )
    )
    lowercase_texts = [
        (str(key), text.lower()) for key, text in enumerate(texts) if text
    ]
    counts = (
        (substring, key, text.count(substring.lower()))
        for substring in SUBSTRINGS
        for key, text in lowercase_texts
    )
    assert actual == sort_rows(
        (substring, "notes", key, count) for substring, key, count in counts if count
    )


def test_regex_search_matches_full_scan(spark, texts, index):
    texts_df = spark.createDataFrame(list(enumerate(texts)), "key int, text string")
    counts = texts_df.select(
        "key", *(regexp_count("text", lit(pattern)) for pattern in PATTERNS)
    ).collect()
    expected = sort_rows(
        (pattern, "notes", str(key), n)
        for key, *row in counts
        for pattern, n in zip(PATTERNS, row)
        if n
    )
    assert {row[0] for row in expected} == set(PATTERNS)
    assert (
        collect_tuples(
            search_patterns(
                spark, index, {pattern: {"pattern": pattern} for pattern in PATTERNS}
            )
        )
        == expected
    )


def test_index_prunes_candidates_before_reading_texts(spark, texts, index):
    stored_index = TrigramIndex(spark, index)
    candidates_df = stored_index.candidates(TextSearch(pattern="needle .* haystack"))
    assert collect_tuples(candidates_df, "row_id") == [(str(len(texts) - 1),)]
    assert "EqualTo(block," in physical_plan(candidates_df)
    assert stored_index.candidates(TextSearch("m²")).count() == sum(
        "m²" in (text or "") for text in texts
    )
    assert stored_index.candidates(TextSearch("unheard of")).count() == 0
    with pytest.raises(ValueError, match="either a substring or a pattern"):
        TextSearch("")


@pytest.mark.parametrize("pattern", ["(rain|de)forest", "(?=m²)"])
def test_matches_include_surrounding_context(spark, texts, index, pattern):
    expected = []
    for key, text in enumerate(texts):
        spans = [
            (0, 0),
            *(match.span() for match in re.finditer(pattern, text or "")),
            (None, None),
        ]
        for match_number, ((_, prev_end), (start, end), (next_start, _)) in enumerate(
            zip(spans, spans[1:], spans[2:])
        ):
            expected.append(
                (
                    "notes",
                    str(key),
                    match_number,
                    text[prev_end:start][-3:],
                    text[start:end],
                    text[end:next_start][:3],
                )
            )
    assert expected and collect_tuples(
        matches_in_context(spark, index, pattern, width=3)
    ) == sort_rows(expected)


def test_indexed_search_matches_find_mentions_on_sample_data(spark, tiny):
    scanned_df = find_mentions(spark, tiny, "forest").selectExpr(
        "coalesce(gdoc_id, string(wordpress_id))", "n_mentions"
    )
    indexed_df = search_catalogue_patterns(
        spark, tiny, {"it": {"substring": "forest"}}
    ).where("table_name LIKE 'posts%'")
    assert (
        collect_tuples(indexed_df, "row_id", "n_matches")
        == collect_tuples(scanned_df)
        != []
    )


def test_index_build_parallelism_scales_with_input_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(trigram_index, "BYTES_PER_TASK", 4000, raising=False)
    texts_df = spark.range(12_000, numPartitions=1)
    texts_df = texts_df.selectExpr(
        "'plots' AS table_name",
        "string(id) AS row_id",
        "format_string('plot %05d', id) AS text",
    )
    index = TrigramIndex(spark, str(tmp_path)).build(texts_df)
    assert len(list(tmp_path.glob("**/grams.parquet/part-*"))) > 25
    assert collect_tuples(index.search({"it": {"substring": "t 0777"}}), "row_id") == [
        (str(key),) for key in range(7770, 7780)
    ]
