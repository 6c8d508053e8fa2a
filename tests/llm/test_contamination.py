"""Tests for spaced-seed contamination detection against a brute-force comparison of all windows."""

import random
import re

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from pressmark.errors import IntegrityError
from pressmark.llm import jobs
from pressmark.llm.contamination import (
    SpacedSeeds,
    find_benchmark_overlaps,
    count_documents_per_item,
    remove_contaminated,
)
from pressmark.session import settings
from tests.llm.support import make_dataframe, prose
from tests.support import sort_rows, physical_plan, read_rows, collect_tuples

ITEMS_SCHEMA = "item_id bigint, text string"


def brute_force(docs, items):
    """Yield (doc_id, number of windows that match a benchmark item) for each document."""

    def hash_words(text):
        return np.array(
            [hash(word) for word in re.findall(r"[^\W_]+", (text or "").lower())]
        )

    hashed_items = [item for _, text in items if len(item := hash_words(text))]
    for doc_id, text in docs:
        doc_hashes, starts = hash_words(text), set()
        for item in hashed_items:
            width, max_mismatches = (
                (13, 2) if len(item) >= 13 else (len(item), int(len(item) >= 8))
            )
            if len(doc_hashes) >= width:
                n_matches = np.trace(
                    sliding_window_view(doc_hashes[:, None] == item, (width, width)),
                    axis1=2,
                    axis2=3,
                )
                starts.update(np.nonzero(n_matches >= width - max_mismatches)[0])
        yield doc_id, len(starts)


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss a window"):
        SpacedSeeds(masks=("11111111",))


@pytest.mark.parametrize(
    ("threshold", "filter_words", "crowd"),
    [("10m", 2**21, 256), ("-1", 1, 256), ("-1", 64, 0)],
)
def test_matches_brute_force_on_substitutions_and_edge_cases(
    spark, threshold, filter_words, crowd
):
    rng = random.Random(5)
    items = [
        (item_id, prose(rng, size)) for item_id, size in enumerate([40, 13, 10, 5, 60])
    ]
    items += [(None, prose(rng, 20)), (7, None), (8, ""), items[0]]

    def make_text_with_excerpt():
        words = rng.choice(items[:6])[1].split()[rng.randint(0, 1) :][
            : rng.randint(10, 16)
        ]
        for pos in rng.sample(range(len(words)), rng.randint(0, 3)):
            words[pos] = "changed"
        return f"{prose(rng, rng.randint(0, 9))} {', '.join(words)}\n{prose(rng, rng.randint(0, 2))}"

    docs = [(i, make_text_with_excerpt()) for i in range(200)] + [
        (300 + i, items[4][1]) for i in range(100)
    ]
    docs += [
        (201, None),
        (202, ""),
        (None, items[0][1]),
        (None, "clean"),
        docs[-1],
        (203, "x " * 50_000 + items[1][1]),
    ]
    benchmark = make_dataframe(spark, items, ITEMS_SCHEMA)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        overlaps = find_benchmark_overlaps(
            make_dataframe(spark, docs),
            benchmark,
            SpacedSeeds(crowd=crowd),
            filter_words,
        )
        assert collect_tuples(overlaps, "doc_id", "n_windows") == sort_rows(
            brute_force(docs, items)
        )
    assert not re.search("Python|Arrow|Cartesian", physical_plan(overlaps))


@pytest.mark.parametrize("crowd", [256, 0])
def test_short_items_match_in_full_and_allow_one_substitution_from_eight_words(
    spark, crowd
):
    # Synthetic benchmark items, plus copies with substituted or missing words.
    items, cases = {
        size: [f"w{size}x{pos}" for pos in range(size)] for size in range(1, 13)
    }, []
    for size, words in items.items():
        cases += [
            (words, ([size], 0, size - 1)),
            (["so", *words, "ends"], ([size], 1, size)),
        ]
        cases += [
            (words[:-1], None),
            (words[1:], None),
            (["changed", *words[1:-1], "changed"], None),
        ]
        for pos in range(size):
            cases.append(
                (
                    [*words[:pos], "changed", *words[pos + 1 :]],
                    size >= 8 and ([size], 0, size - 1),
                )
            )
    docs = make_dataframe(
        spark, [(doc_id, " ".join(words)) for doc_id, (words, _) in enumerate(cases)]
    )
    benchmark = make_dataframe(
        spark, [(size, " ".join(words)) for size, words in items.items()], ITEMS_SCHEMA
    )
    overlaps = find_benchmark_overlaps(docs, benchmark, SpacedSeeds(crowd=crowd))
    expected = [
        (doc_id, *(overlap or ([], None, None)))
        for doc_id, (_, overlap) in enumerate(cases)
    ]
    assert (
        collect_tuples(overlaps, "doc_id", "item_ids", "first_word", "last_word")
        == expected
    )


def test_finds_all_overlaps_when_many_items_share_a_template(spark):
    rng = random.Random(6)
    template = prose(rng, 9)
    items = [
        (item_id, f"{prose(rng, 3)} {template} {prose(rng, item_id % 4)}")
        for item_id in range(400)
    ]
    docs = [
        (doc_id, f"{prose(rng, 6)} {template} {prose(rng, 6)}") for doc_id in range(20)
    ]
    docs += [
        (100 + item_id, f"changed {text.partition(' ')[2]}")
        for item_id, text in items[:20]
    ] + items[200:220]
    tables = make_dataframe(spark, docs), make_dataframe(spark, items, ITEMS_SCHEMA)
    actual = collect_tuples(find_benchmark_overlaps(*tables))
    assert [(doc_id, n_windows) for doc_id, _, n_windows, *_ in actual] == sort_rows(
        brute_force(docs, items)
    )
    assert actual == collect_tuples(
        find_benchmark_overlaps(*tables, SpacedSeeds(crowd=len(items)))
    )


def test_locates_overlap_and_removes_contaminated_document(spark):
    item = "a b c d e f g h i j k l m n"
    docs = make_dataframe(
        spark,
        [
            (1, "So: A b C d x f g h i y k l m!"),
            (2, "a b c x e f g x i j x l m n"),
            (3, None),
        ],
    )
    benchmark = make_dataframe(spark, [(7, item), (9, item)], ITEMS_SCHEMA)
    no_overlap = (False, 0, [], None, None)
    assert collect_tuples(find_benchmark_overlaps(docs, benchmark)) == [
        (1, True, 1, [7], 1, 13),
        (2, *no_overlap),
        (3, *no_overlap),
    ]
    clean_docs = remove_contaminated(docs, benchmark)
    assert clean_docs.dtypes == docs.dtypes
    assert collect_tuples(clean_docs, "doc_id", "mark") == [(2, "extra"), (3, "extra")]


def test_finds_overlap_in_text_without_spaces(spark):
    item = "河水整夜上涨到了早晨下城已经被淹没"
    docs = make_dataframe(
        spark,
        [
            (1, f"据报道{item}所幸无人受伤"),
            (2, item.replace("早晨", "中午")),
            (3, item[::-1]),
        ],
    )
    overlaps = find_benchmark_overlaps(
        docs, make_dataframe(spark, [(7, item)], ITEMS_SCHEMA)
    )
    assert collect_tuples(overlaps, "doc_id", "first_word") == [
        (1, 3),
        (2, 0),
        (3, None),
    ]


def test_common_phrase_item_raises_instead_of_emptying_corpus(spark):
    docs = make_dataframe(
        spark, [(doc_id, f"the text {doc_id}") for doc_id in range(30)]
    )
    benchmark = make_dataframe(spark, [(1, "The"), (2, "Text 7")], ITEMS_SCHEMA)
    assert collect_tuples(count_documents_per_item(docs, benchmark)) == [
        (1, 1, 30),
        (2, 2, 1),
    ]
    with pytest.raises(
        IntegrityError, match=r"\[Row\(item_id=1, width=1, n_docs=30\)\]"
    ):
        remove_contaminated(docs, benchmark)


def test_empty_tables(spark):
    assert not find_benchmark_overlaps(
        make_dataframe(spark, []), make_dataframe(spark, [(1, "a " * 20)], ITEMS_SCHEMA)
    ).collect()
    assert (
        remove_contaminated(
            make_dataframe(spark, [(1, "a " * 20)]),
            make_dataframe(spark, [], ITEMS_SCHEMA),
        ).count()
        == 1
    )


def test_job_matches_brute_force(spark, tiny):
    docs, items = (
        [tuple(row.values())[:2] for row in read_rows(tiny, name)]
        for name in ("documents", "benchmark")
    )
    actual = collect_tuples(jobs.find_contamination(spark, tiny), "doc_id", "n_windows")
    assert actual == sort_rows(brute_force(docs, items))
    assert 0 < sum(n_windows > 0 for _, n_windows in actual) < len(docs) / 5
