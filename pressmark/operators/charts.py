"""Extract origins and variables from chart configs, apply defaults and validate the config schema."""

from __future__ import annotations

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_size,
    coalesce,
    concat,
    concat_ws,
    exists,
    explode,
    forall,
    isnotnull,
    isnull,
    lit,
    map_contains_key,
    regexp_extract,
    size,
    sort_array,
    transform,
    try_element_at,
    when,
)

from pressmark.functions import text, urls, variants
from pressmark.functions.columns import evaluate_once
from pressmark.operators.filters import matching_condition_names
from pressmark.operators.joins import flag_matches
from pressmark.site import Site

CHART_TYPES = ("line", "bar", "area", "scatter", "slope")
DEFAULT_CONFIG = {
    "hasMapTab": False,
    "tab": "chart",
    "type": "line",
    "yAxis": {"min": 0},
}


def with_origin(charts: DataFrame, site: Site) -> DataFrame:
    """Filter to charts that have an origin URL and add ``origin_url`` and ``origin_slug``.

    The slug is null if the origin is external or the site root.
    """
    origins = variants.parse_json_column(charts, "config").withColumn(
        "origin_url", evaluate_once(variants.string_at("config", "$.originUrl"))
    )
    return origins.where(text.is_present("origin_url")).withColumn(
        "origin_slug", evaluate_once(urls.url_slug("origin_url", site))
    )


def with_origin_state(
    charts: DataFrame, live_slugs: DataFrame, site: Site
) -> DataFrame:
    """Apply :func:`with_origin` and add ``is_live``, true if a page is published directly at the origin."""
    return flag_matches(
        with_origin(charts, site),
        live_slugs.toDF("origin_slug"),
        "origin_slug",
        "is_live",
    )


def broken_origins(charts: DataFrame, live_slugs: DataFrame, site: Site) -> DataFrame:
    """Return (chart_id, slug, origin_url) for each chart whose origin is not a published page.

    An origin with a working redirect still counts as broken, because the site looks up related charts by origin only.
    """
    return (
        with_origin_state(charts, live_slugs, site)
        .where("NOT is_live")
        .select("chart_id", "slug", "origin_url")
    )


def with_variable_ids(charts: DataFrame) -> DataFrame:
    """Replace ``config`` with ``variable_ids``, a non-null array of the chart's sorted, distinct variable IDs."""
    dimensions = variants.array_at(variants.parse_fields("config"), "$.dimensions")
    ids = transform(
        dimensions, lambda dimension: variants.integer_at(dimension, "$.variableId")
    )
    distinct_ids = coalesce(sort_array(array_distinct(array_compact(ids))), array())
    return charts.withColumn("variable_ids", evaluate_once(distinct_ids)).drop("config")


def chart_variables(charts: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one (chart_id, variable_id) row per distinct variable in each chart, plus ``extra_columns``."""
    return with_variable_ids(charts).select(
        "chart_id", explode("variable_ids").alias("variable_id"), *extra_columns
    )


def with_settings(charts: DataFrame) -> DataFrame:
    """Add ``settings``, a map of the config's top-level entries, or null if the config is not a JSON object."""
    return charts.withColumn(
        "settings", evaluate_once(variants.object_at(variants.parse_fields("config")))
    )


def _get_setting(key: str) -> Column:
    return try_element_at("settings", lit(key))


def apply_defaults(
    charts: DataFrame, defaults: Mapping[str, Any] = DEFAULT_CONFIG
) -> DataFrame:
    """Merge each chart's config with the defaults to get the effective config used for rendering.

    The merge is shallow, and config values take precedence, including JSON nulls. Missing entries are
    inserted into the raw JSON string to preserve its formatting. ``defaulted`` lists their keys.
    """
    is_missing = {key: ~map_contains_key("settings", key) for key in defaults}
    default_entries = [
        when(is_missing[key], json.dumps({key: value}, separators=(",", ":"))[1:-1])
        for key, value in defaults.items()
    ]
    existing_entries = when(
        size("settings") > 0, regexp_extract("config", r"(?s)\{(.*)\}", 1)
    )

    def get_string_or_default(key: str) -> Column:
        default = defaults.get(key) if isinstance(defaults.get(key), str) else None
        return when(_get_setting(key).isNull(), default).otherwise(
            variants.string_at(_get_setting(key))
        )

    defaulted_keys = matching_condition_names(is_missing)
    output_columns = {
        "config_with_defaults": concat(
            lit("{"), concat_ws(",", *default_entries, existing_entries), lit("}")
        ),
        "n_keys": size("settings") + size(defaulted_keys),
        "defaulted": array_join(defaulted_keys, ","),
        "chart_type": get_string_or_default("type"),
        "tab": get_string_or_default("tab"),
    }
    is_object = isnotnull("settings")
    return with_settings(charts).select(
        "chart_id",
        *(when(is_object, value).alias(name) for name, value in output_columns.items()),
    )


def config_violations(charts: DataFrame) -> DataFrame:
    """Return (chart_id, rule) for each config schema violation.

    A config that is not a JSON object violates only ``config``. ``dimensions`` must be a non-empty
    array whose elements each have an integer ``variableId``. The other rules are named after
    optional keys and validate the value's type when the key is present.
    """
    dimensions = variants.array_at(_get_setting("dimensions"))
    keywords = variants.array_at(_get_setting("keywords"))
    optional_checks = {
        "version": variants.integer_at(_get_setting("version")).isNotNull(),
        "hasMapTab": variants.boolean_at(_get_setting("hasMapTab")).isNotNull(),
        "originUrl": variants.string_at(_get_setting("originUrl")).isNotNull(),
        "keywords": forall(
            keywords, lambda keyword: variants.string_at(keyword).isNotNull()
        ),
        "type": variants.string_at(_get_setting("type")).isin(*CHART_TYPES),
    }
    violations = {
        "config": isnull("settings"),
        "dimensions": isnotnull("settings")
        & ~(array_size(dimensions) > 0).eqNullSafe(True),
        "variableId": exists(
            dimensions,
            lambda dimension: variants.integer_at(dimension, "$.variableId").isNull(),
        ),
    }
    violations |= {
        key: _get_setting(key).isNotNull() & ~is_valid.eqNullSafe(True)
        for key, is_valid in optional_checks.items()
    }
    return with_settings(charts).select(
        "chart_id", explode(matching_condition_names(violations)).alias("rule")
    )
