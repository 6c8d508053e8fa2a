"""Tags of charts, datasets and legacy posts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, posexplode, sort_array

from pressmark import scratch
from pressmark.operators.joins import skew_aware_join

# Maps each taggable item kind to its table.
TAGGED_TABLES = {"chart": "charts", "dataset": "datasets", "post": "posts"}
ITEM_KEY = ("item_kind", "item_id")


def item_links(tag_links: DataFrame) -> DataFrame:
    """Unpivot tag links into distinct (item_kind, item_id, tag_id) rows."""
    item_structs = ", ".join(
        f"('{kind}' AS item_kind, {kind}_id AS item_id)" for kind in TAGGED_TABLES
    )
    return (
        tag_links.selectExpr(f"inline(array({item_structs}))", "tag_id")
        .where("item_id IS NOT NULL")
        .distinct()
    )


def chart_tags(tag_links: DataFrame, tags: DataFrame) -> DataFrame:
    """Return (chart_id, tag_id, tag_name) for each link from a chart to an existing tag, keeping duplicates."""
    return skew_aware_join(
        tag_links.where("chart_id IS NOT NULL").select("chart_id", "tag_id"),
        tags,
        "tag_id",
    )


def cooccurrence(tag_links: DataFrame) -> DataFrame:
    """Return (tag_a, tag_b, n_shared, overlap) for each tag pair sharing an item; overlap is the Jaccard index.

    There is no self-join on items, so very frequent tags add no extra cost. Items with identical
    tag sets are pre-aggregated. The size of a set is bounded by the number of distinct tags, and
    every pair it generates appears in the result.
    """
    tag_sets = (
        item_links(tag_links)
        .groupBy(*ITEM_KEY)
        .agg(sort_array(collect_list("tag_id")).alias("tags"))
    )
    exploded = scratch.materialize(tag_sets.groupBy("tags").count()).select(
        "*", posexplode("tags").alias("place", "tag_a")
    )
    tag_counts = exploded.groupBy("tag_a").agg(F.sum("count"))
    pairs = exploded.selectExpr(
        "tag_a", "explode(slice(tags, place + 2, size(tags))) AS tag_b", "count"
    )
    pair_counts = pairs.groupBy("tag_a", "tag_b").agg(F.sum("count").alias("n_shared"))
    joined = skew_aware_join(
        skew_aware_join(pair_counts, tag_counts.toDF("tag_a", "n_a"), "tag_a"),
        tag_counts.toDF("tag_b", "n_b"),
        "tag_b",
    )
    return joined.selectExpr(
        "tag_a", "tag_b", "n_shared", "n_shared / (n_a + n_b - n_shared) AS overlap"
    )
