"""Tests for the edit-distance join against a brute-force comparison. All strings and typos are synthetic."""

import random
import string

import pytest

from pressmark.operators import spellings
from pressmark.operators.spellings import FuzzyMatcher
from pressmark.plans.links import jobs
from pressmark.plans.traffic.jobs import suggest_redirects
from pressmark.scratch import materialize
from pressmark.session import settings
from tests.support import (
    formatted_plan,
    sort_rows,
    physical_plan,
    rows_shuffled,
    collect_tuples,
)

ALPHABET = "aabcé \n\U0001f332"


def levenshtein(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for index, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[index] + (left_char != right_char),
                    prev_row[index + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


@pytest.mark.parametrize(
    ("distance", "broadcast_bytes", "crowd"),
    [(1, "10m", 999), (2, "-1", 4), (3, "10m", 999)],
)
def test_finds_all_pairs_within_edit_distance_for_any_string_length(
    spark, distance, broadcast_bytes, crowd
):
    rng = random.Random(distance)
    base_texts = ["".join(rng.choices(ALPHABET, k=length)) for length in range(16)] + [
        "a" * 12,
        "ab" * 7,
    ]

    def make_typo_row(text: str) -> tuple:
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", *ALPHABET])
                + text[pos + rng.randint(0, 1) :]
            )
        return rng.choice(["x", None]), text

    terms, candidates = (
        [make_typo_row(base) for base in base_texts * 12] + [("x", None), ("x", "")]
        for _ in range(2)
    )
    joined = {
        (key_a, a, b)
        for key_a, a in terms
        for key_b, b in candidates
        if key_a == key_b and None not in (a, b)
    }
    scored_pairs = (
        (key_a, a, b, levenshtein(a, b))
        for key_a, a, b in joined
        if abs(len(a) - len(b)) <= distance
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}):
        sides = ((terms, "term"), (candidates, "candidate"))
        dfs = (
            spark.createDataFrame(rows, f"text string, {name} string")
            for rows, name in sides
        )
        pairs_df = FuzzyMatcher(*dfs, distance, by=["text"], crowd=crowd).pairs()
        assert collect_tuples(pairs_df) == sort_rows(
            pair for pair in scored_pairs if 0 < pair[-1] <= distance
        )
        assert "NestedLoop" not in physical_plan(
            pairs_df
        ) and "Cartesian" not in physical_plan(pairs_df)


def test_fuzzy_matches_broken_links_and_similar_names(spark, tables):
    targets = ("/forrest", "/grapher/oax", "/renamed", "/nothing-like-it", "/forest")
    html = "".join(f'<a href="{target}">x</a>' for target in targets)
    long_name = "".join(map(str, range(2000)))
    folder = tables(
        posts=[
            {"post_id": 1, "slug": "forest", "published": True, "content_html": html}
        ],
        charts=[
            {"chart_id": i, "slug": slug}
            for i, slug in enumerate(["oat", "oak", "oak", "ok", "forrest", None])
        ],
        slug_redirects=[
            {"redirect_id": 1, "kind": "post", "slug": "renamed", "to_slug": "forest"}
        ],
        variables=[
            {"variable_id": i, "variable_name": name}
            for i, name in enumerate([long_name, f" {long_name}!"])
        ],
    )
    assert collect_tuples(jobs.closest_spellings(spark, folder)) == [
        ("chart", "oax", "oak", 1, 3),
        ("post", "forrest", "forest", 1, 1),
        ("post", "nothing-like-it", None, None, 0),
        ("variable", f" {long_name}!", long_name, 2, 1),
        ("variable", long_name, f" {long_name}!", 2, 1),
    ]
    assert collect_tuples(
        jobs.match_spellings(spark, folder, "posts.slug", "charts.slug", 1)
    ) == [("forest", "forrest", 1, 1)]


def test_suggests_redirects_for_unmatched_page_paths(spark, tables):
    views = [
        (0, "/forrest/"),
        *enumerate(["/forrest/", "/forrest?a", "/forests", "/grapher/oax", "/", "/x"]),
    ]
    folder = tables(
        posts=[{"post_id": 1, "slug": "forest", "published": True}],
        charts=[{"chart_id": 1, "slug": "oak"}],
        slug_redirects=[
            {"redirect_id": 1, "kind": "post", "slug": "forests", "to_slug": "forest"}
        ],
        pageviews=[{"view_id": key, "page_path": path} for key, path in views],
    )
    assert collect_tuples(suggest_redirects(spark, folder)) == [
        ("forrest", 2, "forest", 1, 1),
        ("grapher/oax", 1, "grapher/oak", 1, 1),
        ("x", 1, None, None, 0),
    ]


def make_numbered_names(spark, count: int):
    return spark.range(count, numPartitions=4).selectExpr(
        "format_string('Forest area, plot %03d', id)"
    )


def test_shuffled_rows_per_string_are_bounded_regardless_of_match_count(spark):
    names_df = make_numbered_names(spark, 1000)
    closest_df = FuzzyMatcher(
        names_df.toDF("term"), names_df.toDF("candidate")
    ).closest()
    assert min(row.n_close for row in closest_df.collect()) == 3 * 9 + 3 * 81
    assert rows_shuffled(closest_df) <= 15 * 1000


@pytest.mark.parametrize(("n_terms", "n_candidates"), [(120, 5), (5, 120)])
def test_splitting_larger_join_side_does_not_drop_or_duplicate_pairs(
    spark, n_terms, n_candidates
):
    terms_df = make_numbered_names(spark, n_terms).toDF("term")
    candidates_df = make_numbered_names(spark, n_candidates).toDF("candidate")
    expected_df = terms_df.crossJoin(candidates_df).selectExpr(
        "*", "levenshtein(term, candidate) AS distance"
    )
    assert collect_tuples(
        FuzzyMatcher(terms_df, candidates_df, crowd=8).pairs()
    ) == collect_tuples(expected_df.where("distance IN (1, 2)"))


def test_suggest_redirects_does_not_shuffle_every_matching_pair(spark, tables):
    slugs = [f"forest-plot-{number:03}" for number in range(1000)]
    folder = tables(
        posts=[
            {"post_id": key, "slug": slug, "published": True}
            for key, slug in enumerate(slugs[::2])
        ],
        pageviews=[
            {"view_id": key, "page_path": f"/{slug}"}
            for key, slug in enumerate(slugs[1::2])
        ],
    )
    suggestions_df = suggest_redirects(spark, folder)
    assert {
        row.slug: (row.distance, row.n_close) for row in suggestions_df.collect()
    } == {
        missing: (
            1,
            sum(levenshtein(missing[-3:], live[-3:]) <= 2 for live in slugs[::2]),
        )
        for missing in slugs[1::2]
    }
    assert rows_shuffled(suggestions_df) <= 15 * len(slugs)


def test_signature_selection_does_not_shuffle_one_row_per_trigram(spark, monkeypatch):
    shuffle_row_counts = []

    def record_shuffle_and_materialize(df):
        df.collect()
        if "ShuffleQueryStage" in formatted_plan(df):
            shuffle_row_counts.append(rows_shuffled(df))
        return materialize(df)

    monkeypatch.setattr(spellings, "materialize", record_shuffle_and_materialize)
    names_df = (
        make_numbered_names(spark, 1000)
        .toDF("name")
        .selectExpr("name || ', in hectares for each thousand people'")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        FuzzyMatcher(names_df.toDF("term"), names_df.toDF("candidate"))
    assert max(shuffle_row_counts) <= 10 * 1000


def test_uses_fewer_signatures_when_rare_trigrams_do_not_overlap(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices(string.ascii_lowercase, k=40)) for _ in range(1000)]
    term = f"{texts[0][:10]}-{texts[0][11:30]}{texts[0][31:]}"
    candidates_df = spark.createDataFrame(
        [(text,) for text in texts], "candidate string"
    )
    closest_df = FuzzyMatcher(
        spark.createDataFrame([(term,)], "term string"), candidates_df
    ).closest()
    assert closest_df.collect() == [(term, texts[0], 2, 1)]
    assert rows_shuffled(closest_df) <= 4 * len(texts)


@pytest.mark.parametrize("crowd", [6, 999])
def test_trigram_hash_collisions_do_not_drop_or_duplicate_pairs(
    spark, monkeypatch, crowd
):
    monkeypatch.setattr(spellings, "CODE_BITS", 7)
    monkeypatch.setattr(spellings, "COUNTERS", 3)
    rng = random.Random(0)
    texts = {"".join(rng.choices("aaab ", k=rng.randint(3, 13))) for _ in range(250)}
    terms_df = spark.createDataFrame([(text,) for text in texts], "term string")
    candidates_df = terms_df.toDF("candidate")
    scored_pairs = (
        (a, b, levenshtein(a, b))
        for a in texts
        for b in texts
        if abs(len(a) - len(b)) <= 2
    )
    pairs_df = FuzzyMatcher(terms_df, candidates_df, crowd=crowd).pairs()
    assert collect_tuples(pairs_df) == sort_rows(
        pair for pair in scored_pairs if 0 < pair[-1] <= 2
    )


def test_results_use_callers_spark_session(spark):
    names_df = make_numbered_names(spark, 3)
    matcher = FuzzyMatcher(names_df.toDF("term"), names_df.toDF("candidate"))
    assert (
        matcher.pairs().sparkSession is spark
        and matcher.closest().sparkSession is spark
    )
