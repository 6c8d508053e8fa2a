"""Tests for the suggestion models, evaluated on held-out data."""

import json
import random
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from pressmark.learning.classifier import WordClassifier
from pressmark.plans.links.jobs import related_charts
from pressmark.plans.suggestions import jobs
from pressmark.session import settings
from tests.support import (
    html_prose,
    read_rows,
    rows_shuffled,
    collect_tuples,
    split_words,
)


def group_tags_by(input_dir: str, key_column: str) -> dict[int, set[int]]:
    valid_tag_ids = {tag["tag_id"] for tag in read_rows(input_dir, "tags")}
    tags_by_key = defaultdict(set)
    for link in read_rows(input_dir, "tag_links"):
        if link[key_column] is not None and link["tag_id"] in valid_tag_ids:
            tags_by_key[link[key_column]].add(link["tag_id"])
    return dict(tags_by_key)


def is_at_or_after(timestamp: datetime | None, cutoff: datetime) -> bool:
    return timestamp is not None and timestamp >= cutoff


def test_post_type_predictions_beat_majority_class_baseline(spark, medium):
    labelled = [row for row in read_rows(medium, "posts_gdocs") if row["post_type"]]
    held_out = {
        row["gdoc_id"]: row["post_type"]
        for row in labelled
        if is_at_or_after(row["published_at"], datetime(2024, 7, 1))
    }
    ((majority_class, _),) = Counter(
        row["post_type"] for row in labelled if row["gdoc_id"] not in held_out
    ).most_common(1)
    predictions = jobs.learn_post_type(spark, medium).collect()

    hits = sum(held_out.get(row.gdoc_id) == row.predicted_type for row in predictions)
    assert (hits - list(held_out.values()).count(majority_class)) / len(held_out) >= 0.3
    n_posts = len(read_rows(medium, "posts")) + len(read_rows(medium, "posts_gdocs"))
    assert len(predictions) == n_posts - len(labelled) + len(held_out)
    assert all(0 < row.confidence <= 1 for row in predictions)


def test_predictions_are_independent_of_held_out_labels_and_partitioning(
    spark, small, tables
):
    relabelled = [
        (
            row | {"post_type": "other"}
            if is_at_or_after(row["published_at"], datetime(2024, 7, 1))
            else row
        )
        for row in reversed(read_rows(small, "posts_gdocs"))
    ]
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        predictions = collect_tuples(
            jobs.learn_post_type(
                spark, tables(posts=read_rows(small, "posts"), posts_gdocs=relabelled)
            )
        )
    assert predictions == collect_tuples(jobs.learn_post_type(spark, small))


def test_posts_get_prediction_row_without_text_or_training_data(spark, tables):
    assert collect_tuples(
        jobs.learn_post_type(spark, tables(posts=[{"post_id": 1}]))
    ) == [(1, None, None, None)]
    input_dir = tables(
        posts=[{"post_id": 1}], posts_gdocs=[{"gdoc_id": "a", "post_type": "author"}]
    )
    assert collect_tuples(jobs.learn_post_type(spark, input_dir)) == [
        (1, None, "author", 1.0)
    ]


def test_tag_suggestions_beat_popularity_baseline(spark, medium):
    tags_by_chart = group_tags_by(medium, "chart_id")
    charts = read_rows(medium, "charts")
    held_out_ids = {
        chart["chart_id"]
        for chart in charts
        if is_at_or_after(chart["created_at"], datetime(2024, 1, 1))
    }
    train_ids = {
        chart["chart_id"] for chart in charts
    } & tags_by_chart.keys() - held_out_ids
    top_tags = {
        tag
        for tag, _ in Counter(
            tag for chart_id in train_ids for tag in tags_by_chart[chart_id]
        ).most_common(3)
    }
    suggestions = defaultdict(dict)
    for chart_id, _, tag, score in collect_tuples(
        jobs.suggest_chart_tags(spark, medium)
    ):
        suggestions[chart_id][tag] = score

    assert suggestions.keys() == {chart["chart_id"] for chart in charts} - train_ids
    assert all(
        len(scores) == 3
        and list(scores.values()) == sorted(scores.values(), reverse=True)
        for scores in suggestions.values()
    )
    eval_ids = held_out_ids & tags_by_chart.keys()
    hits = sum(
        bool(tags_by_chart[chart_id] & suggestions[chart_id].keys())
        for chart_id in eval_ids
    )
    assert hits >= 2 * sum(
        bool(tags_by_chart[chart_id] & top_tags) for chart_id in eval_ids
    )


def test_posts_in_same_topic_share_tags_more_often_than_random_pairs(spark, medium):
    assignments = jobs.cluster_post_topics(spark, medium).collect()
    words_by_post = {
        row["post_id"]: split_words(
            f"{row['title'] or ''} {html_prose(row['content_html'])}"
        )
        for row in read_rows(medium, "posts")
    }
    assert {row.post_id: row.topic is None for row in assignments} == {
        post_id: not words for post_id, words in words_by_post.items()
    }
    clusters = defaultdict(list)
    for row in assignments:
        if row.topic is not None:
            clusters[row.topic, row.top_words].append(row.post_id)
    assert 8 <= len(clusters) == len({topic for topic, _ in clusters}) <= 16
    for (_, top_words), post_ids in clusters.items():
        assert len(post_ids) <= len(assignments) / 2
        assert set(top_words.split()) <= {
            word.lower() for post_id in post_ids for word in words_by_post[post_id]
        }

    tags_by_post = group_tags_by(medium, "post_id")
    rng = random.Random(1)
    tagged_posts = [row for row in assignments if row.post_id in tags_by_post]
    pairs = [rng.sample(tagged_posts, 2) for _ in range(100_000)]
    overlaps = [
        (a.topic == b.topic, bool(tags_by_post[a.post_id] & tags_by_post[b.post_id]))
        for a, b in pairs
    ]
    same_topic_overlaps = [
        shares_tag for same_topic, shares_tag in overlaps if same_topic
    ]
    assert sum(same_topic_overlaps) / len(same_topic_overlaps) >= 3 * sum(
        shares_tag for _, shares_tag in overlaps
    ) / len(overlaps)


def test_broken_origins_are_resolved_by_redirect_letter_case_or_variable(spark, tables):
    """Variables are unique to each page and titles are random noise. One in five charts has a broken origin URL."""
    rng = random.Random(4)
    noise_words = [f"word{n}" for n in range(40)]

    def make_chart(chart_id: int, origin_url: str, variable_id: int) -> dict:
        config = {"originUrl": origin_url, "dimensions": [{"variableId": variable_id}]}
        return {
            "chart_id": chart_id,
            "title": " ".join(rng.sample(noise_words, 4)),
            "config": json.dumps(config),
        }

    page_by_chart = {key: key % 21 for key in range(600)}
    charts = [
        make_chart(key, f"/page{page}" if key % 5 else "/gone", 10 * page + key % 2)
        for key, page in page_by_chart.items()
    ]
    charts += [
        make_chart(-1, "/PAGE3", 0),
        make_chart(-2, "/hop0", 0),
        make_chart(-3, "/hop5", 0),
        make_chart(-4, "//other.test/", 0),
    ]
    hops = [*(f"hop{n}" for n in range(7)), "page4"]
    input_dir = tables(
        charts=charts,
        posts=[
            {"post_id": page, "slug": f"page{page}", "published": True}
            for page in range(21)
        ],
        slug_redirects=[
            {"redirect_id": n, "kind": "post", "slug": hops[n], "to_slug": hops[n + 1]}
            for n in range(7)
        ],
    )
    expected = [(-2, "page4", "long_redirect"), (-1, "page3", "letter_case")]
    expected += [
        (key, f"page{page}", "variable")
        for key, page in page_by_chart.items()
        if not key % 5
    ]
    assert (
        collect_tuples(
            jobs.suggest_origin_posts(spark, input_dir),
            "chart_id",
            "suggested_slug",
            "basis",
        )
        == expected
    )


def test_page_without_charts_is_matched_by_unique_slug_word(spark, tables):
    trees = ["oak", "elm", "ash", "yew"]
    origin_urls = [f"/about-{tree}" for tree in trees[:-1]] + ["/gone"]
    input_dir = tables(
        posts=[
            {"post_id": key, "slug": f"about-{tree}", "published": True}
            for key, tree in enumerate(trees)
        ],
        charts=[
            {
                "chart_id": key,
                "title": f"Height of {trees[key]}",
                "config": json.dumps({"originUrl": origin_url}),
            }
            for key, origin_url in enumerate(origin_urls)
        ],
    )
    assert collect_tuples(jobs.suggest_origin_posts(spark, input_dir)) == [
        (3, "gone", "about-yew", 0.75, "page_word", "yew")
    ]


def test_suggestions_for_held_out_origins_match_or_beat_popularity_baseline(
    spark, medium, tables
):
    true_slugs = dict(
        collect_tuples(related_charts(spark, medium), "chart_id", "post_slug")
    )
    held_out = {
        chart_id: true_slugs[chart_id]
        for chart_id in random.Random(6).sample(
            sorted(true_slugs), len(true_slugs) // 4
        )
    }
    charts = read_rows(medium, "charts")
    for chart in charts:
        if chart["chart_id"] in held_out:
            chart["config"] = json.dumps(
                json.loads(chart["config"]) | {"originUrl": "/gone"}
            )
    input_dir = tables(
        charts=charts,
        **{name: read_rows(medium, name) for name in ("posts", "posts_gdocs")},
    )
    suggestions = dict(
        collect_tuples(
            jobs.suggest_origin_posts(spark, input_dir), "chart_id", "suggested_slug"
        )
    )
    assert sum(
        suggestions[chart_id] == slug for chart_id, slug in held_out.items()
    ) >= max(Counter(held_out.values()).values())


def test_suggestions_for_renamed_origins_far_outperform_popularity_baseline(
    spark, medium, tables
):
    """Each held-out origin gets a synthetic broken URL: its true slug with one word added, removed or replaced."""
    rng = random.Random(7)
    true_slugs = dict(
        collect_tuples(related_charts(spark, medium), "chart_id", "post_slug")
    )
    held_out = {
        chart_id: true_slugs[chart_id]
        for chart_id in rng.sample(sorted(true_slugs), len(true_slugs) // 4)
    }
    charts = read_rows(medium, "charts")
    for chart in charts:
        if chart["chart_id"] in held_out:
            words = held_out[chart["chart_id"]].split("-")
            position = rng.randrange(len(words))
            words[position : position + 1] = rng.choice(
                [[], ["former"], [words[position], "2019"]]
            )
            chart["config"] = json.dumps(
                json.loads(chart["config"]) | {"originUrl": "/" + "-".join(words)}
            )
    input_dir = tables(
        charts=charts,
        **{name: read_rows(medium, name) for name in ("posts", "posts_gdocs")},
    )
    suggestions = dict(
        collect_tuples(
            jobs.suggest_origin_posts(spark, input_dir), "chart_id", "suggested_slug"
        )
    )
    hits = sum(suggestions.get(chart_id) == slug for chart_id, slug in held_out.items())
    assert hits > 0.8 * len(held_out) > 4 * max(Counter(held_out.values()).values())


def test_scores_are_probabilities_over_all_labels(spark):
    train_df = spark.createDataFrame(
        [([], label) for label in range(20)], "words array<string>, label int"
    )
    texts_df = spark.createDataFrame([(1, ["unknown"])], "id int, words array<string>")
    ranked_df = WordClassifier.train(train_df, smoothing=1).rank_labels(
        texts_df, ["id"], 2
    )
    assert [row.score for row in ranked_df.collect()] == pytest.approx(
        [1 / 20, 1 / 20], rel=1e-4
    )


def test_clustering_finds_topics_distinguished_only_by_rare_words(spark, tables):
    """Two topics have 2000 words each and every post samples 20, so a word occurs in about 1 in 200 posts."""
    rng = random.Random(8)
    titles = [
        " ".join(f"s{post_id % 2}w{word}" for word in rng.sample(range(2000), 20))
        for post_id in range(6000)
    ]
    input_dir = tables(
        posts=[
            {"post_id": post_id, "title": title} for post_id, title in enumerate(titles)
        ]
    )
    assignments = collect_tuples(
        jobs.cluster_post_topics(spark, input_dir, 2), "post_id", "topic"
    )
    confusion = Counter((post_id % 2, topic) for post_id, topic in assignments)
    assert max(
        confusion[0, 0] + confusion[1, 1], confusion[0, 1] + confusion[1, 0]
    ) > 0.95 * len(titles)


@pytest.mark.parametrize("broadcast_bytes", ["10m", "4k"])
def test_rank_labels_does_not_shuffle_every_text_label_pair(spark, broadcast_bytes):
    rng, labels = random.Random(9), range(50)
    weights = {
        (f"w{word}", label): rng.randrange(10**6)
        for word in range(21)
        for label in labels
    }
    texts = [(key, ["w20", f"w{key % 20}", "unknown"]) for key in range(100)]
    weight_rows = [
        (word, label, -label, weight) for (word, label), weight in weights.items()
    ]
    model = WordClassifier(
        spark.createDataFrame(
            [(label, -label) for label in labels], "label int, prior bigint"
        ),
        spark.createDataFrame(
            weight_rows, "word string, label int, prior bigint, weight bigint"
        ),
        n_examples=1,
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}):
        ranked_df = model.rank_labels(
            spark.createDataFrame(texts, "id int, words array<string>"), ["id"], 1
        )
        predictions = {row.id: row.label for row in ranked_df.collect()}
    assert predictions == {
        key: max(
            labels,
            key=lambda label: sum(weights.get((word, label), 0) for word in words)
            - label,
        )
        for key, words in texts
    }
    assert rows_shuffled(ranked_df) <= 4 * len(texts)
