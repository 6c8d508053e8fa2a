"""A bitmap index that computes facet counts for any selection without scanning the source table.

Each facet value is stored as a bitmap of the rows that have it. A selection combines the bitmaps of the values it
filters on, and a value's count is the cardinality of the intersection of its bitmap with the selection bitmap.
"""

from __future__ import annotations

import json
import operator
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    broadcast,
    count,
    explode,
    expr,
    inline,
    lit,
    struct,
)
from pyspark.sql.types import ArrayType

from pressmark.functions.columns import literal_columns, quoted
from pressmark.operators import bitmaps
from pressmark.operators.joins import (
    ROW_OVERHEAD,
    skew_aware_join,
    fits_broadcast,
    union_by_name,
)
from pressmark.scratch import materialize, materialize_with_metrics
from pressmark.sources.files import Folder
from pressmark.sources.tables import table_path, write_tables
from pressmark.sources.versions import Versions

BITMAPS_SCHEMA = "facet string, facet_value string, block bigint, bits bigint"
TOTALS = "facet string, facet_value string, n bigint"
FACETS_FILE = "facets.json"
# The bitmap of all rows is stored as a facet with an empty name.
ALL_ROWS = ""

Values = Mapping[str, Sequence[Any]]


@dataclass(frozen=True)
class DrillDownStep:
    """The filters for one drill-down step. Each field maps facets to values, and all filters are combined with AND.

    A row must have every value in ``all_of``, at least one value per facet in ``any_of``, and no value in
    ``none_of``. Numbers and booleans are compared as strings.
    """

    all_of: Values = field(default_factory=dict)
    any_of: Values = field(default_factory=dict)
    none_of: Values = field(default_factory=dict)

    def demands(self) -> Iterator[tuple[str, list[str], bool]]:
        """Yield (facet, values, must_match) filters: a row needs one of the values if ``must_match``, otherwise none."""
        for facet, values in self.all_of.items():
            yield from ((facet, [value], True) for value in _texts(values))
        yield from (
            (facet, _texts(values), True) for facet, values in self.any_of.items()
        )
        yield from (
            (facet, _texts(values), False) for facet, values in self.none_of.items()
        )


def _texts(values: Sequence[Any]) -> list[str]:
    if not isinstance(values, (list, tuple)) or None in values:
        raise ValueError(f"{values!r} is not a list of facet values")
    return [value if isinstance(value, str) else json.dumps(value) for value in values]


class FacetIndex:
    """A versioned facet index stored under a root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._versions = Versions(spark, root)

    def build(
        self,
        df: DataFrame,
        facets: Mapping[str, Column],
        key: str | None = None,
        linked: Mapping[str, DataFrame] | None = None,
    ) -> FacetIndex:
        """Index all rows as a new version. Readers see the previous version until it commits.

        ``facets`` maps facet names to scalar or array columns. ``linked`` maps facet names to two-column tables of
        (row ``key``, facet value). Values are compared as strings and counted once per row. Nulls are ignored.
        """
        linked = linked or {}
        facet_names = [*facets, *linked]
        if (
            not facet_names
            or len({ALL_ROWS, *facet_names}) <= len(facet_names)
            or (linked and not key)
        ):
            raise ValueError(
                "facets need names of their own, and linked facets the key of the rows"
            )
        array_flags = [
            isinstance(schema_field.dataType, ArrayType)
            for schema_field in df.select(*facets.values()).schema
        ]
        arrays = {ALL_ROWS: lit([""])}
        arrays |= {
            name: col if is_array else array(col)
            for (name, col), is_array in zip(facets.items(), array_flags)
        }
        facet_structs = (
            struct(
                *literal_columns(facet=name), col.cast("array<string>").alias("values")
            )
            for name, col in arrays.items()
        )
        row_key = F.col(quoted(key)) if linked else lit(0)
        positions_df = materialize(
            bitmaps.with_bit_positions(
                df.select(row_key.alias("key"), array(*facet_structs).alias("cells"))
            )
        )

        row_facets_df = positions_df.select("block", "bit", inline("cells"))
        value_dfs = [
            row_facets_df.select(
                "block", "bit", "facet", explode("values").alias("facet_value")
            )
        ]
        for name, link_df in linked.items():
            joined_df = skew_aware_join(
                link_df.toDF("key", "value"), positions_df.drop("cells"), "key"
            )
            value_dfs.append(
                joined_df.select(
                    "block",
                    "bit",
                    *literal_columns(facet=name),
                    expr("string(value) AS facet_value"),
                )
            )
        masks = bitmaps.masks(
            union_by_name(value_dfs).where("facet_value IS NOT NULL"),
            "facet",
            "facet_value",
        )
        with self._versions.writing() as version:
            bitmaps_df = write_tables(self._spark, {"bitmaps": masks}, version.folder)[
                "bitmaps"
            ]
            totals = bitmaps_df.groupBy("facet", "facet_value").agg(
                F.sum(bit_count("bits")).alias("n")
            )
            write_tables(self._spark, {"totals": totals}, version.folder)
            Folder(self._spark, version.folder).create(
                FACETS_FILE, json.dumps(facet_names)
            )
        return self

    def drill_down(
        self,
        steps: Sequence[DrillDownStep | Mapping],
        facets: Sequence[str] | None = None,
    ) -> DataFrame:
        """Return non-zero counts as (step, facet, facet_value, n, n_selected) for ``facets`` (default: all facets).

        Step 0 selects all rows and uses precomputed counts. Each of ``steps`` narrows the previous selection. All steps
        share two index scans: one for the values they filter on, and one for the facets to count.
        """
        folder = self._versions.latest().folder
        indexed_facets = json.loads(Folder(self._spark, folder).read(FACETS_FILE))
        step_filters = [
            list(
                (DrillDownStep(**step) if isinstance(step, Mapping) else step).demands()
            )
            for step in steps
        ]
        if unknown := {
            *(facets or ()),
            *(facet for step in step_filters for facet, _, _ in step),
        } - set(indexed_facets):
            raise ValueError(
                f"the index has the facets {', '.join(indexed_facets)}, but not {', '.join(sorted(unknown))}"
            )
        is_requested = F.col("facet").isin(*(facets or indexed_facets))
        totals = self._spark.read.schema(TOTALS).parquet(table_path(folder, "totals"))
        n_rows = (
            totals.where(F.col("facet") == ALL_ROWS)
            .select("n")
            .scalar()
            .alias("n_selected")
        )
        unfiltered_counts = totals.where(is_requested).select(
            *literal_columns(step=0), "*", n_rows
        )
        if not steps:
            return unfiltered_counts

        bitmaps_df = self._spark.read.schema(BITMAPS_SCHEMA).parquet(
            table_path(folder, "bitmaps")
        )
        selections, row_counts = self._selections(
            bitmaps_df, [[(ALL_ROWS, [""], True), *step_filters[0]], *step_filters[1:]]
        )
        count_exprs = (
            expr(f"sum(bit_count(bits & {name})) AS {name}") for name in row_counts
        )
        joined_df = bitmaps_df.where(is_requested).join(selections, "block")
        step_structs = (
            f"({n} AS step, {name} AS n, {row_counts[name] or 0}L AS n_selected)"
            for n, name in enumerate(row_counts, 1)
        )
        unpivot_expr = expr(f"inline(array({', '.join(step_structs)}))")
        counts = (
            joined_df.groupBy("facet", "facet_value")
            .agg(*count_exprs)
            .select("facet", "facet_value", unpivot_expr)
        )
        return unfiltered_counts.unionByName(counts.where("n > 0"))

    def _selections(
        self, bitmaps_df: DataFrame, step_filters: list[list[tuple]]
    ) -> tuple[DataFrame, dict[str, int | None]]:
        """Return a DataFrame with one selection bitmap column per step, and the number of rows each step selects.

        Blocks with no selected rows are dropped, so a small selection can be broadcast regardless of table size.
        """
        conditions, mask_clauses = {}, []
        for step in step_filters:
            mask_clauses.append("")
            for facet, values, must_match in step:
                name = f"having_{len(conditions)}"
                conditions[name] = (F.col("facet") == facet) & F.col(
                    "facet_value"
                ).isin(values)
                mask_clauses[-1] += f" & {name}" if must_match else f" & ~{name}"
        masks = {
            f"step_{step}": f"-1L{clauses}"
            for step, clauses in enumerate(accumulate(mask_clauses), 1)
        }
        blocks = bitmaps.union_bitmaps(
            bitmaps_df.where(reduce(operator.or_, conditions.values())), conditions
        )
        selections, metrics = materialize_with_metrics(
            blocks.selectExpr(
                "block", *(f"{mask} AS {name}" for name, mask in masks.items())
            ).where("step_1 != 0"),
            blocks=count("*"),
            **{name: F.sum(bit_count(name)) for name in masks},
        )
        can_broadcast = fits_broadcast(
            self._spark,
            metrics["blocks"] * (ROW_OVERHEAD + 8 * len(selections.columns)),
        )
        return broadcast(selections) if can_broadcast else selections, {
            name: metrics[name] for name in masks
        }
