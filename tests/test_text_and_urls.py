"""Tests for the whitespace, word, number, timestamp and URL functions."""

import math
from collections import Counter
from datetime import date, datetime, timedelta
from functools import partial

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from pressmark import session
from pressmark.functions import entity_links, numbers, text, times, urls
from pressmark.plans.links.jobs import url_to_slug
from pressmark.site import Site
from tests.support import evaluate, collect_tuples, split_words

EXPECTED_SLUGS = {
    "https://example.org/a": "a",
    " HTTP://WWW.Example.ORG/Notes/A%20b//?x=/y#z\u00a0": "Notes/A%20b",
    "example.org/a/": "a",
    "//example.org/a": "a",
    "/a#top": "a",
    "/": None,
    "https://example.org?next=/a": None,
    "a": None,
    "//a": None,
    "https://example.org.example.com/a": None,
    "https://example.org:8080/a": None,
    "https://blog.example.org/a": None,
    "https://exampleXorg/a": None,
    "ftp://example.org/a": None,
    "": None,
    None: None,
}


def test_search_terms_split_into_words():
    assert text.term_words("Forest_cover,  2nd") == ["forest", "cover", "2nd"]
    with pytest.raises(ValueError):
        text.term_words(" - ")


def test_whitespace_is_collapsed_and_trimmed(spark):
    values = ["\t a\u00a0\u2003b\r\nc ", " \u3000\x85", "a b", "", None]
    assert evaluate(spark, text.tidy, values) == ["a b c", None, "a b", None, None]
    assert evaluate(spark, text.strip, values) == [
        "a\u00a0\u2003b\r\nc",
        "",
        "a b",
        "",
        None,
    ]
    assert evaluate(spark, text.is_present, values) == [True, False, True, False, None]


def test_truncate_counts_code_points(spark):
    assert evaluate(spark, lambda c: text.truncate(c, 5), ["🌲" * 5, "🌲" * 6]) == [
        "🌲" * 5,
        "🌲🌲...",
    ]


@settings(max_examples=8, deadline=None, database=None)
@example(["𝐀a a𝐀 a", "i I İ", "σ Σ ς"])
@given(
    st.lists(
        st.text("aAİΣςé木2₂_-' \n\u0301🌲𝐀", max_size=20), min_size=20, max_size=50
    )
)
def test_tokenization_and_word_counts_match_python_reference(spark, values):
    expected = [[word.lower() for word in split_words(value)] for value in values]
    assert evaluate(spark, text.words, values) == expected
    word_counts = evaluate(spark, lambda c: text.word_counts(text.words(c)), values)
    assert [sorted(map(tuple, pairs)) for pairs in word_counts] == [
        sorted(Counter(words).items()) for words in expected
    ]
    for term in ("A", "İ", "𝐀", "ς"):
        term_counts = evaluate(spark, partial(text.term_count, term=term), values)
        assert term_counts == [words.count(term.lower()) for words in expected]


def test_literal_pattern_escapes_regex_metacharacters(spark):
    pattern = text.literal_pattern(r"a.\E(")
    assert evaluate(
        spark, lambda c: col(c).rlike(pattern), [r"a.\E(", r"ab\E(", "a.("]
    ) == [True, False, False]


def test_non_finite_values_become_null(spark):
    values = [1.5, -0.0, math.nan, math.inf, -math.inf, None]
    assert evaluate(spark, numbers.finite, values, "double") == [
        1.5,
        0.0,
        None,
        None,
        None,
        None,
    ]


def test_round_to_rounds_half_away_from_zero_and_preserves_huge_values(spark):
    rounded = evaluate(
        spark,
        lambda c: numbers.round_to(col(c), lit(1)),
        [0.25, -0.25, 0.04, 1e308, None],
        "double",
    )
    assert rounded == [0.3, -0.3, 0.0, 1e308, None]


def test_timestamp_functions_ignore_session_time_zone(spark):
    """The first timestamp falls in a DST gap in the session time zone, and the second predates the Unix epoch."""
    values = [
        datetime(2024, 3, 10, 2, 30, 0, 7),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
    ]
    expected_micros = [
        (value - datetime(1970, 1, 1)) // timedelta(microseconds=1) for value in values
    ]
    assert (
        evaluate(spark, times.epoch_micros, values, "timestamp_ntz") == expected_micros
    )
    assert evaluate(spark, times.week, values, "timestamp_ntz") == [
        date(2024, 3, 4),
        date(1969, 12, 29),
    ]


def test_url_slugs(spark):
    assert evaluate(
        spark, lambda c: urls.url_slug(c, Site()), list(EXPECTED_SLUGS)
    ) == list(EXPECTED_SLUGS.values())


def test_link_classification(spark):
    expected = {
        "about": "internal_link",
        "/a:b": "internal_link",
        "HTTPS://www.example.org?x": "internal_link",
        "//example.org": "internal_link",
        "https://example.org.example.com/x": "external_link",
        "http://example.org:80/": "external_link",
        "MailTo:someone@example.com": None,
        "#top": None,
        "": None,
    }
    assert evaluate(
        spark, lambda c: urls.classify_link(c, Site()), list(expected)
    ) == list(expected.values())


def test_site_host_is_read_from_session_config(spark, tables):
    input_dir = tables(
        charts=[{"chart_id": 1, "config": '{"originUrl": "https://example.net/a"}'}]
    )
    with session.settings(spark, {"spark.pressmark.site.host": "example.net"}):
        assert collect_tuples(url_to_slug(spark, input_dir), "on_site", "slug") == [
            (True, "a")
        ]


def test_table_link_rule_takes_precedence_over_column_rule(spark):
    def build_urls(table):
        return evaluate(
            spark,
            entity_links.find_link_rule(Site(), table, "slug").url,
            ["a b ", "\u00a0", None],
        )

    assert build_urls("posts") == ["https://example.org/a b ", None, None]
    assert (
        build_urls("charts")
        == build_urls(None)
        == ["https://example.org/grapher/a b ", None, None]
    )
    assert entity_links.find_link_rule(Site(), "users", "user_id") is None


def test_row_links(spark):
    expected = {
        "/site/charts/7": "https://admin.example.org/admin/charts/7/edit",
        "/site/posts_gdocs/a b": "https://admin.example.org/admin/gdocs/a b/preview",
        "/site/posts_gdocs/a/b": None,
        "/site/users/7": None,
        "site/charts/7": None,
        "https://example.com/site/charts/7": None,
        None: None,
    }
    assert evaluate(
        spark, lambda c: entity_links.row_link_url(c, Site()), list(expected)
    ) == list(expected.values())
