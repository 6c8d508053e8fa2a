"""Tests comparing the positional index with a brute-force scan. All articles are synthetic."""

import json
import random
from pathlib import Path

import pytest

from pressmark.operators.positions import PositionalQuery, find_hits
from pressmark.plans.ingestion.jobs import obsolete_versions
from pressmark.plans.search import jobs
from pressmark.session import settings
from pressmark.sources.position_index import PositionIndex
from pressmark.sources.tables import Database
from pressmark.sources.versions import Versions
from tests.support import sort_rows, collect_tuples

SEARCHES = {
    "word": PositionalQuery("oak"),
    "phrase": PositionalQuery("Oak, ELM"),
    "overlapping": PositionalQuery("oak oak"),
    "starts": PositionalQuery("oa* elm a*"),
    "near": PositionalQuery("oak", near=["ash", "yew"], within=2),
    "near itself": PositionalQuery("oak", near=["oak*"], within=1),
    "phrases near": PositionalQuery("elm ash", near=["oak oaks", "yew"], within=3),
    "far": PositionalQuery("yew", near=["ash ash"], within=2**31),
    "filtered": PositionalQuery("elm", having=["oak", "ash*"], lacking=["yew elm"]),
    "unknown": PositionalQuery("oak fir"),
}


def spans(words: list[str], term: str) -> list[range]:
    patterns = term.lower().replace(",", "").split()
    candidates = (
        range(start, start + len(patterns))
        for start in range(len(words) - len(patterns) + 1)
    )

    def matches_pattern(word: str, pattern: str) -> bool:
        return (
            word.startswith(pattern[:-1]) if pattern.endswith("*") else word == pattern
        )

    return [
        span
        for span in candidates
        if all(
            matches_pattern(words[pos], pattern) for pos, pattern in zip(span, patterns)
        )
    ]


def find_hits_by_scan(words: list[str], query: PositionalQuery) -> list[int]:
    if not all(spans(words, term) for term in query.having) or any(
        spans(words, term) for term in query.lacking
    ):
        return []
    near_spans = [span for term in query.near for span in spans(words, term)]

    def is_near(hit: range) -> bool:
        return any(
            0 < max(other[0] - hit[-1], hit[0] - other[-1]) <= query.within
            for other in near_spans
        )

    return [
        hit[0] for hit in spans(words, query.term) if not query.near or is_near(hit)
    ]


def post(key: int, html: str | None, slug: str | None = None, **overrides) -> dict:
    return {
        "post_id": key,
        "slug": slug,
        "published": True,
        "content_html": html,
    } | overrides


def document(key: str, text: str, slug: str | None = None, **overrides) -> dict:
    return {
        "gdoc_id": key,
        "slug": slug,
        "published": True,
        "content_json": json.dumps({"text": text}),
    } | overrides


def found(index: PositionIndex, term: str) -> set:
    return {
        row.gdoc_id or row.wordpress_id for row in index.search({"it": term}).collect()
    }


def test_all_query_types_match_brute_force_scan(spark):
    rng = random.Random(1)
    pages = [
        rng.choices("oak oak oaks elm ash yew".split(), k=rng.randint(0, 40))
        for _ in range(150)
    ]
    postings = [
        (page, word, pos)
        for page, words in enumerate(pages)
        for pos, word in enumerate(words)
    ]
    hits = find_hits(
        spark.createDataFrame(postings, "page int, word string, position int"),
        ["page"],
        SEARCHES,
    )
    scan_results = (
        (page, name, find_hits_by_scan(words, query))
        for page, words in enumerate(pages)
        for name, query in SEARCHES.items()
    )
    expected = sort_rows(
        (page, name, len(positions), positions[0])
        for page, name, positions in scan_results
        if positions
    )
    assert collect_tuples(hits) == expected
    assert {row[1] for row in expected} == SEARCHES.keys() - {"unknown"}


@pytest.mark.parametrize(
    "request_",
    ["", "*", "oak **", {"term": "oak", "near": "elm"}, {"term": "oak", "within": 0}],
)
def test_rejects_invalid_query(request_):
    with pytest.raises(ValueError):
        assert not PositionalQuery.of(request_).words


def test_revisions_are_indexed_incrementally_and_idempotently(spark, tables, tmp_path):
    def revision_metadata(revision_id: int, deleted: bool = False) -> dict:
        return {"revision_id": revision_id, "deleted": deleted}

    input_dir = tables(
        posts=[post(key, "<b>Forest</b>&nbsp;cover", f"s{key}") for key in range(1, 8)]
        + [post(8, None)],
        posts_gdocs=[
            document("hides 5", "forest cover", "s5"),
            document("stays", "ÉTÉ forest cover"),
        ],
        posts_revisions=[
            post(2, "no forests", "s2", **revision_metadata(9)),
            post(2, "forest cover, saved earlier", "s2", **revision_metadata(1)),
            post(3, "forest cover", "s3", **revision_metadata(2, deleted=True)),
            post(4, "forest cover", "s4", published=False, **revision_metadata(3)),
            post(7, "<b>Forest</b>&nbsp;cover", "renamed", **revision_metadata(4)),
        ],
        posts_gdocs_revisions=[
            document("hides 5", "forest cover", "moved", **revision_metadata(1)),
            *[
                document(
                    "hides 6",
                    "a forest cover forest cover",
                    "s6",
                    **revision_metadata(2),
                )
            ]
            * 2,
        ],
    )
    index_dir = str(tmp_path)
    assert collect_tuples(jobs.update_search_index(spark, input_dir, index_dir)) == [
        (1, 9, 0, 0)
    ]
    assert collect_tuples(
        jobs.update_search_index(spark, input_dir, index_dir, revised=True)
    ) == [(2, 3, 5, 4)]
    files_before = set(tmp_path.rglob("*"))
    assert collect_tuples(
        jobs.update_search_index(spark, input_dir, index_dir, revised=True)
    ) == [(2, 0, 8, 0)]
    assert set(tmp_path.rglob("*")) == files_before

    hits = jobs.search_positions(
        spark,
        index_dir,
        {"phrase": "forest cover", "plural": "forests", "accent": "ét*"},
    )
    assert collect_tuples(hits) == [
        ("accent", None, "stays", 1, 0),
        ("phrase", None, "hides 5", 1, 0),
        ("phrase", None, "hides 6", 2, 1),
        ("phrase", None, "stays", 1, 1),
        *(("phrase", key, None, 1, 0) for key in (1, 5, 7)),
        ("plural", 2, None, 1, 1),
    ]
    assert all(index_dir in file for file in hits.inputFiles())


def test_failed_update_is_atomic_and_merge_removes_stale_postings(
    spark, tables, tmp_path, monkeypatch
):
    index = PositionIndex(spark, str(tmp_path))
    index.update(
        Database(spark, tables(posts=[post(key, "old oak") for key in range(4)]))
    )
    updated_db = Database(spark, tables(posts=[post(0, "old oak"), post(1, "new oak")]))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Versions, "complete", lambda *_: 1 / 0)
        index.update(updated_db)
    assert found(index, "old oak") == {0, 1, 2, 3}

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert index.update(updated_db) == (3, 1, 1, 3)
    assert (found(index, "old oak"), found(index, "oak")) == ({0}, {0, 1})
    obsolete = {
        Path(path).name
        for (path,) in collect_tuples(obsolete_versions(spark, str(tmp_path), keep=1))
    }
    (merged_segment,) = (
        path for path in (tmp_path / "segments").iterdir() if path.name not in obsolete
    )
    assert spark.read.parquet(str(merged_segment)).count() == 4


def test_index_search_matches_scan_jobs_on_sample_data(spark, tiny, tmp_path):
    jobs.update_search_index(spark, tiny, str(tmp_path))
    boolean_query = {
        "term": "forest cover",
        "having": ["the"],
        "lacking": ["rainforest"],
    }
    hits = collect_tuples(
        jobs.search_positions(
            spark, str(tmp_path), {"word": "forest", "boolean": boolean_query}
        )
    )
    word_hits = collect_tuples(
        jobs.search_pages_by_word(spark, tiny), "wordpress_id", "gdoc_id", "n_mentions"
    )
    boolean_hits = jobs.search_words_and_phrases(
        spark, tiny, ["the"], ["forest cover"], ["rainforest"]
    )
    assert [row[1:4] for row in hits if row[0] == "word"] == word_hits != []
    assert [row[1:3] for row in hits if row[0] == "boolean"] == collect_tuples(
        boolean_hits, "wordpress_id", "gdoc_id"
    )
