"""Tests for extracting text, links, layout and Markdown from legacy HTML. The malformed markup is synthetic."""

import html
import re

import pytest

from pressmark.functions import markdown, markup
from pressmark.plans.posts import jobs
from tests.support import evaluate, html_prose, read_rows, collect_tuples, split_words


@pytest.fixture
def post(tables):
    return lambda content: tables(
        posts=[{"post_id": 1, "content_html": content}, {"post_id": 2}]
    )


def test_character_references_decode_as_in_a_browser(spark):
    values = [
        "&amp;lt; &lt; &eacute;&Eacute; &percnt; &NotEqualTilde; &apos;",
        "&#65;&#x41;&#X1F332;&#0000000039; &#150; &#65 x",
        "&#0; &#xD800; &#1114112; &#99999999999999999999; &#xFFFFFFFFFFFFFFFFFF;",
        "R&D & && &; &#; &#x; &unknown; &copy 2020 &",
        "",
    ]
    assert evaluate(spark, markup.decode_characters, values) == [
        html.unescape(value) for value in values
    ]
    assert evaluate(spark, markup.decode_characters, ["?a=1&copy=2", None]) == [
        "?a=1&copy=2",
        None,
    ]


def test_prose_extracts_visible_text(spark):
    expected = {
        "a<b>c</b>&nbsp;\r\nd": "a c d",
        "a<!-- <script> -->b<SCRIPT type=x>'<!--' </p></script >c<style>p>a{}</STYLE>d": "a b c d",
        "a<i title='<!-- > '>b<i title=it's>c<scripted>d": "a b c d",
        "1 < 2 and x <y, so <p>z": "1 < 2 and x <y, so z",
        "&lt;b&gt;": "<b>",
        "<!DOCTYPE html>a<!-- never closed <p>b": " a ",
        "a<script>never closed": "a ",
        None: None,
    }
    assert evaluate(spark, markup.prose, list(expected)) == list(expected.values())


def test_prose_matches_html_parser(spark, small):
    contents = [row["content_html"] or "" for row in read_rows(small, "posts")]
    assert evaluate(spark, markup.prose, contents) == [
        html_prose(content) for content in contents
    ]


def test_link_extraction_handles_all_quote_styles_and_skips_hidden_markup(spark, post):
    content = """
        <A HREF=/bare/ rel=x><a title='href="/no" >' href = ' /single?a=1&amp;b=2 '>
        <a data-href="/no" hreflang=en download href="//other.test/" href="/no"><abbr href="/no"><a name=x>
        <img data-src="/no"><IMG/src="#kept"><img src=""><a href="#top"><a href="mailto:x@example.com">
        <!-- <a href="/no"> --><script><a href="/no"></script><p title="<a href='/no'>"><a href="/bare/">
    """
    assert collect_tuples(jobs.post_links(spark, post(content))) == [
        (1, 0, "internal_link", "/bare/"),
        (1, 1, "internal_link", "/single?a=1&b=2"),
        (1, 2, "external_link", "//other.test/"),
        (1, 3, "image", "#kept"),
        (1, 4, "internal_link", "/bare/"),
    ]


def test_only_internal_iframes_are_chart_embeds(spark, post):
    content = """
        <iframe src="https://other.test/grapher/no"><a href="/grapher/no"><iframe src="/grapher/">
        <iframe data-src="/grapher/no" SRC=WWW.example.org/grapher/A/b/?tab=map><iframe src="/Grapher/no">
        <iframe src=" /grapher/c#x ">
    """
    assert collect_tuples(jobs.post_charts(spark, post(content))) == [
        (1, 0, "A/b"),
        (1, 1, "c"),
    ]


def test_layout_blocks_track_nesting_depth(spark, post):
    content = """
        <!-- wp:columns --><!--wp:site/teaser\t{"a": /--><!-- note --><!-- wp:column {"w":1} --><!-- wp:rule/-->
        <!-- /wp:column --><!-- /wp:columns --><!-- /wp:stray --><script><!-- wp:no --></script>
        <!-- wp:list --><!-- wp:item -->
    """
    assert collect_tuples(jobs.layout_blocks(spark, post(content))) == [
        (1, 0, "columns", None, False, 0),
        (1, 1, "site/teaser", '{"a":', True, 1),
        (1, 2, "column", '{"w":1}', False, 1),
        (1, 3, "rule", None, True, 2),
        (1, 4, "list", None, False, 0),
        (1, 5, "item", None, False, 0),
    ]


def test_markdown_preserves_structure(spark):
    expected = {
        "<H2 id=x>\n Big\r\ntitle</H2><p>one<p>two<br>three": "## Big title\n\none\n\ntwo\nthree",
        "<ul><li><p>a</p><li>b<ol><li>c</li></ol></li></ul>": "- a\n\n- b\n\n- c",
        "<strong>a <em>b</em></strong> <B>c</B> <i>d</i>": "**a *b*** **c** *d*",
        "<p><b>open <b>closed</b> <a name=x>anchor</a>": "open **closed** anchor",
        "<a title='>' href=/a?x&amp;y><img alt='A tree' data-src=no src='t.png'></a>": "[![A tree](t.png)](/a?x&y)",
        "<a href=/lost>open <a href=/kept>closed</a> <img src=$1>": "open [closed](/kept) ![]($1)",
        "<td>a</td><td>b</td><span title='<b>'>c</b><!-- x --><style>y</style>": "a b c",
        "caf&eacute;\x01b\x02": "café b",
        "<!-- only a comment -->": "",
        "": "",
        None: None,
    }
    assert evaluate(spark, markdown.html_markdown, list(expected)) == list(
        expected.values()
    )


def test_markdown_words_match_visible_text(spark, small, tmp_path):
    markdown_by_post = dict(
        jobs.html_to_markdown(spark, small, str(tmp_path)).collect()
    )
    for row in read_rows(small, "posts"):
        markdown_text = markdown_by_post[row["post_id"]]
        assert (markdown_text is None) == (row["content_html"] is None)
        text_without_urls = re.sub(
            r"!\[[^\]]*\]\([^)]*\)|\]\([^)]*\)", " ", markdown_text or ""
        )
        assert split_words(text_without_urls) == split_words(
            html_prose(row["content_html"])
        )


def test_very_long_content_is_not_truncated(spark, post):
    filler = "x-y <z " * 100_000
    link = f"<a {'k=v ' * 50_000}href=/end>{filler}<b>{' ' * 100_000}5 %</b></a>"
    folder = post(f"<!--{filler}--><script>{filler}</script>{link}")
    assert collect_tuples(jobs.post_links(spark, folder), "url") == [("/end",)]
    assert collect_tuples(jobs.regex_rows(spark, folder), "matched", "percent") == [
        ("5 %", 5.0)
    ]
    assert dict(jobs.html_to_markdown(spark, folder).collect())[1].endswith(
        "5 %**](/end)"
    )


def test_markdown_handles_nested_and_unusual_markup(spark):
    expected = {
        "<b>a <b>b</b> c</b>": "**a **b** c**",
        "<i>a <i>b <i>c</i> d</i> e</i></i>": "*a *b *c* d* e*",
        '<a href="/x"><h2>Title</h2></a>': "## [Title](/x)",
        'x<a href="/x"> <div><h2>One</h2>\n<p>two<br>three</p></div> </a><p>y</p>': "x\n\n## [One two three](/x)\n\ny",
        '<a href="/x"></a><a href="/y"><p></p></a>': "[](/x)\n\n[](/y)",
        "a<!-->b<!--->c<!-- d -->e": "a b c e",
        "&copy2020 &notit; &notin;": "©2020 ¬it; ∉",
        '<a href="?a&region&amp;b&copy=1">&regional</a>': "[®ional](?a&region&b&copy=1)",
    }
    assert evaluate(spark, markdown.html_markdown, list(expected)) == list(
        expected.values()
    )


def test_pattern_matches_accepts_custom_regex_and_column(spark, tables):
    folder = tables(tags=[{"tag_id": 1, "tag_name": "a1 b22"}, {"tag_id": 2}])
    assert collect_tuples(
        jobs.pattern_matches(spark, folder, "tags", "tag_name", "[0-9]+")
    ) == [(1, 0, "1"), (1, 1, "22")]
