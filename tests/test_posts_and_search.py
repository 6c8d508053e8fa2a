"""Tests for post visibility and the search jobs."""

import json
import re

import pytest

from pressmark.plans.posts import jobs as post_jobs
from pressmark.plans.search import jobs
from tests.support import document_prose, html_prose, read_rows, collect_tuples


def make_legacy_post(post_id, slug, content="", **overrides):
    return {
        "post_id": post_id,
        "slug": slug,
        "published": True,
        "content_html": content,
    } | overrides


def document(gdoc_id, slug, text="", **overrides):
    content = json.dumps({"body": [{"type": "callout", "text": text}]})
    return {
        "gdoc_id": gdoc_id,
        "slug": slug,
        "published": True,
        "content_json": content,
    } | overrides


@pytest.fixture
def pages(tables):
    return lambda *contents: tables(
        posts=[
            make_legacy_post(post_id, None, content)
            for post_id, content in enumerate(contents)
        ]
    )


def test_only_published_document_supersedes_legacy_post_with_same_slug(spark, tables):
    folder = tables(
        posts=[
            make_legacy_post(1, "moved", "forest"),
            make_legacy_post(2, "drafted", "forest", legacy_kind="entry"),
            make_legacy_post(3, "drafted", "<b>again</b>", legacy_kind="about"),
            make_legacy_post(4, None),
            make_legacy_post(5, "Moved"),
            make_legacy_post(6, "unknown", "forest", published=None),
        ],
        posts_gdocs=[
            document("a", "moved", "new"),
            document("b", "drafted", published=False),
            document("c", None),
        ],
    )
    unified_df = post_jobs.posts_unified_with_content(spark, folder)
    assert collect_tuples(
        unified_df, "wordpress_id", "gdoc_id", "post_type", "markdown"
    ) == [
        (None, "a", None, "new"),
        (None, "c", None, ""),
        (2, None, "linear-topic-page", "forest"),
        (3, None, "about-page", "**again**"),
        (4, None, "article", ""),
        (5, None, "article", ""),
    ]
    assert (
        spark.sql("SELECT count(archieml) FROM posts_unified_with_content").first()[0]
        == 2
    )
    assert collect_tuples(jobs.search_pages_by_word(spark, folder), "wordpress_id") == [
        (2,)
    ]


def test_word_search_matches_whole_visible_words(spark, pages):
    folder = pages(
        "FOREST forest-based forest_area <b>for&#101;st</b>s",
        "forests rainforest forest2 forest&eacute; fo<b>rest",
        "<a href=/forest title=forest><!-- forest --><script>forest</script>",
        None,
    )
    assert collect_tuples(
        jobs.search_pages_by_word(spark, folder), "wordpress_id", "n_mentions"
    ) == [(0, 4)]


def test_phrase_search_ignores_separators_and_respects_word_boundaries(spark, pages):
    folder = pages(
        "the forest, <b>cover</b> timber",
        "the forest coverage",
        "the forest energy rainforest",
        "forest energy",
    )
    hits_df = jobs.search_words_and_phrases(spark, folder)
    assert collect_tuples(hits_df, "wordpress_id", "matched_terms") == [
        (0, "forest cover,timber")
    ]
    required_only_df = jobs.search_words_and_phrases(
        spark, folder, all_of=["energy"], any_of=[], none_of=[]
    )
    assert collect_tuples(required_only_df, "wordpress_id") == [(2,), (3,)]


def test_snippet_contains_first_mention_after_multibyte_characters(spark, pages):
    (hit,) = jobs.find_mentions(
        spark, pages("🌲İ" * 300 + " DeFORESTation " + "x" * 300 + " forest")
    ).collect()
    assert (
        hit.n_mentions == 2
        and "DeFORESTation" in hit.snippet
        and len(hit.snippet) == 120
    )


def test_mentions_match_full_scan(spark, small):
    prose = {
        (row["post_id"], None): html_prose(row["content_html"])
        for row in read_rows(small, "posts")
    }
    prose |= {
        (None, row["gdoc_id"]): document_prose(row["content_json"])
        for row in read_rows(small, "posts_gdocs")
    }
    live_keys = collect_tuples(
        post_jobs.posts_unified(spark, small), "wordpress_id", "gdoc_id"
    )
    expected = {
        key: count
        for key in live_keys
        if (count := len(re.findall("(?i)forest", prose[key])))
    }
    hits = jobs.find_mentions(spark, small).collect()
    assert {row[:2]: row.n_mentions for row in hits} == expected
    for row in hits:
        offset = prose[row[:2]].lower().index("forest")
        assert (
            row.snippet
            in prose[row[:2]][
                max(offset + 6 - len(row.snippet), 0) : offset + len(row.snippet)
            ]
        )


def test_persisted_index_serves_subsequent_queries(spark, pages, tmp_path):
    jobs.ranked_search(
        spark, pages("oak oak elm", "oak elm ash", "elm", "<br>"), output=str(tmp_path)
    )
    hits = {
        row.wordpress_id: row
        for row in jobs.search_index(
            spark, str(tmp_path), ["Oak", "oak", "yew"]
        ).collect()
    }
    assert set(hits) == {0, 1}
    assert hits[0].score > hits[1].score > 0 and hits[0].n_terms == 1
