"""Tests for exact and approximate counts over the page view log."""

import random
from datetime import datetime, timedelta

from pressmark.operators.spans import count_in_spans
from pressmark.plans.plain_sql import plain_sql
from pressmark.plans.traffic import jobs
from tests.support import connect_duckdb, collect_tuples

MICROSECOND = timedelta(microseconds=1)


def test_span_counts_match_range_join(spark):
    rng = random.Random(1)
    timestamps = [
        datetime(1970, 1, 1) + MICROSECOND * rng.randint(-(2**bits), 2**bits)
        for bits in range(1, 53)
        for _ in range(3)
    ]
    events = [(rng.choice("ab"), rng.choice(timestamps)) for _ in range(600)]
    spans = [
        (key, rng.choice("abc"), *sorted(rng.choices(timestamps, k=2)))
        for key in range(200)
    ]
    counts_df = count_in_spans(
        spark.createDataFrame(events, "page string, at timestamp_ntz"),
        spark.createDataFrame(
            spans, "key int, page string, start timestamp_ntz, end timestamp_ntz"
        ),
        "page",
    )
    expected = [
        (key, page, sum(p == page and start <= ts < end for p, ts in events))
        for key, page, start, end in spans
    ]
    assert collect_tuples(counts_df) == expected


def test_launch_week_includes_start_and_excludes_end(spark, tables):
    start = datetime(2024, 3, 8)
    week = timedelta(hours=168)
    views = [
        (start - MICROSECOND, "/a"),
        (start, "/a/?x"),
        (start + week - MICROSECOND, "/"),
        (start + week, "/a"),
        (None, "/a"),
    ]
    input_dir = tables(
        posts_gdocs=[
            {
                "gdoc_id": str(slug),
                "slug": slug,
                "published": True,
                "published_at": start,
            }
            for slug in ("a", "/", None)
        ],
        pageviews=[
            {"view_id": key, "viewed_at": ts, "page_path": path}
            for key, (ts, path) in enumerate(views)
        ]
        * 2,
    )
    assert collect_tuples(jobs.launch_week_views(spark, input_dir)) == [
        ("/", 0, 2, 0.0),
        ("None", 0, 2, 0.0),
        ("a", 1, 2, 0.5),
    ]


def test_query_joins_databases_in_separate_directories(spark, tables):
    editorial_dir = tables(posts=[{"post_id": 1, "slug": "a", "published": True}])
    analytics_dir = tables(pageviews=[{"view_id": 1, "page_path": "/a"}] * 2)
    traffic_df = jobs.cross_database_post_traffic(spark, editorial_dir, analytics_dir)
    assert collect_tuples(traffic_df, "slug", "n_views", "n_visitors") == [("a", 1, 0)]
    join_sql = "SELECT * FROM `editorial.posts` JOIN `analytics.pageviews` ON page_path = '/' || slug"
    assert spark.sql(join_sql).count() == 2
    assert not spark.newSession().catalog.tableExists("`analytics.pageviews`")


def test_approx_visitor_counts_are_within_tolerance(spark, medium):
    with connect_duckdb(medium) as connection:
        counts = connection.sql(
            f"""SELECT slug, coalesce(month, 'all'), count(DISTINCT visitor_id)
                FROM (SELECT *, strftime(viewed_at, '%Y-%m') AS month FROM ({plain_sql("distinct_views")}))
                WHERE slug IS NOT NULL AND viewed_at IS NOT NULL GROUP BY slug, ROLLUP (month)"""
        )
        exact_counts = {
            (slug, period): n_visitors for slug, period, n_visitors in counts.fetchall()
        }
    estimates = {
        (slug, period): n_visitors
        for slug, period, n_visitors in jobs.approx_page_visitors(
            spark, medium
        ).collect()
    }
    assert estimates.keys() == exact_counts.keys()
    for key, n_visitors in exact_counts.items():
        assert abs(estimates[key] - n_visitors) <= (
            max(0.05 * n_visitors, 1) if n_visitors else 0
        )
