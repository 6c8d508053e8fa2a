"""A copy of a table, clustered for multi-column lookups.

Each clustering column is bucketed into cells at sampled quantiles. The cells of all but the last column are grouped into
strips, and each strip is split into files along the last column. Each file therefore covers a narrow range of every
clustering column, regardless of data distribution. Per-file min/max statistics are stored in a table for file pruning.
Within a file, rows are Z-ordered by cell, so Parquet's own statistics and Bloom filters can skip more data.
"""

from __future__ import annotations

import json
import logging
import math
import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    lit,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import StructType

from pressmark.functions.columns import quoted
from pressmark.functions.json_text import literal
from pressmark.operators import filters
from pressmark.operators.filters import Filter
from pressmark.operators.joins import salted_join
from pressmark.sources.files import Folder
from pressmark.sources.tables import table_path, write_tables
from pressmark.sources.versions import Versions

log = logging.getLogger(__name__)

MAX_CELL_BITS, MAX_COLUMNS = 12, 5
CELLS_PER_FILE, SAMPLES_PER_CELL = 256, 16
ROWS_PER_FILE = 5_000_000
# Small tables are still split into MIN_FILES files, unless the files would be too small.
MIN_FILES, MIN_ROWS_PER_FILE = 32, 2_000
LAYOUT_FILE = "layout.json"
FILE_COLUMNS = ("file_name", "n_rows", "file_size")


class ScanStats(NamedTuple):
    """File, row and byte counts for the files a lookup scans (``n_*``) and for the whole table (``of_*``)."""

    n_files: int
    n_rows: int
    n_bytes: int
    of_files: int
    of_rows: int
    of_bytes: int


class Lookup(NamedTuple):
    rows: DataFrame
    reading: ScanStats


class _Layout(NamedTuple):
    """Version metadata: schema, bits per cell ID, cell boundaries per column as strings, and total (files, rows, bytes)."""

    schema: Mapping
    bits: int
    cuts: Mapping[str, Sequence[str]]
    size: Sequence[int] = ()

    def type_of(self, column: str) -> str:
        return StructType.fromJson(self.schema)[column].dataType.simpleString()

    def with_cells(
        self,
        df: DataFrame,
        cell_specs: Mapping[str, tuple[str, str]],
        coarser_by: int = 0,
    ) -> DataFrame:
        """Add a cell ID column for each ``name: (clustering column, value expression)`` entry in ``cell_specs``.

        Cell IDs are non-decreasing in the value. Each projection is one binary search step that yields one more bit,
        so the whole search runs in generated code.
        """
        df = df.withColumns(dict.fromkeys(cell_specs, lit(0)))
        for stride in (2**bit for bit in range(self.bits, coarser_by, -1)):
            cell_exprs = {}
            for name, (column, value) in cell_specs.items():
                midpoints = ", ".join(
                    map(literal, self.cuts[column][stride // 2 - 1 :: stride])
                )
                midpoint = f"get(CAST(array({midpoints}) AS ARRAY<{self.type_of(column)}>), {name})"
                cell_exprs[name] = F.expr(
                    f"2 * {name} + IF({midpoint} < {value}, 1, 0)"
                )
            df = df.withColumns(cell_exprs)
        return df

    @property
    def own_cells(self) -> dict[str, tuple[str, str]]:
        return {
            f"_cell_{index}": (column, quoted(column))
            for index, column in enumerate(self.cuts)
        }

    def bounds(self, column: str) -> tuple[str, str]:
        index = list(self.cuts).index(column)
        return f"least_{index}", f"greatest_{index}"

    @property
    def files_schema(self) -> str:
        bound_fields = (
            f"{bound} {self.type_of(column)}"
            for column in self.cuts
            for bound in self.bounds(column)
        )
        return f"file_name string, n_rows bigint, file_size bigint, {', '.join(bound_fields)}"


def _quantiles(
    df: DataFrame, columns: Sequence[str], n_rows: int, n_cells: int
) -> dict[str, list[str]]:
    fraction = min(1.0, n_cells * SAMPLES_PER_CELL / max(n_rows, 1))
    # PySpark ignores the seed keyword unless fraction is also passed by keyword.
    sample_df = df.select(*map(quoted, columns)).sample(fraction=fraction, seed=0)
    sorted_df = sample_df.agg(
        *(sort_array(collect_list(quoted(name))).alias(name) for name in columns)
    )
    quantile_exprs = (
        f"transform(sequence(1L, {n_cells - 1}), _cell -> string(get({name}, int(_cell * size({name}) DIV {n_cells}))))"
        for name in map(quoted, columns)
    )
    return dict(
        zip(
            columns,
            sorted_df.select(
                *(array_compact(F.expr(expr)) for expr in quantile_exprs)
            ).first(),
        )
    )


def _z_value(cell_cols: Sequence[str], bits: int) -> Column:
    """Compute the Z-order value by interleaving the bits of ``cell_cols``."""
    bit_mappings = (
        (cell_cols[-1 - pos % len(cell_cols)], pos // len(cell_cols), pos)
        for pos in range(len(cell_cols) * bits)
    )
    return F.expr(
        " | ".join(
            f"shiftleft(bigint(bit_get({cell}, {bit})), {pos})"
            for cell, bit, pos in bit_mappings
        )
    )


def _strip_sort_key(cell_cols: Sequence[str], bits: int, n_files: int) -> Column:
    """Build a key that sorts rows by strip, then by last cell ID, with roughly the same number of splits per column.

    Partitioning by Z-order value would give files wider ranges in the later columns and align them with the curve's
    major boundaries, so a narrow range query crossing a boundary would scan twice as many files.
    """
    strip_id = lit(0).cast("bigint")
    files_per_strip = n_files
    for index, cell in enumerate(cell_cols[:-1]):
        n_splits = round(files_per_strip ** (1 / (len(cell_cols) - index)))
        strip_id = strip_id * n_splits + shiftright(col(cell) * n_splits, bits)
        files_per_strip /= n_splits
    return shiftleft(strip_id, bits) + col(cell_cols[-1])


def _may_contain_matches(
    file_stats: DataFrame, layout: _Layout, predicate: Filter
) -> Column:
    """Build a condition that is true when a file's min/max range may contain rows matching ``predicate``."""
    if predicate.column not in layout.cuts:
        return lit(True)
    min_col, max_col = layout.bounds(predicate.column)
    if predicate.test in ("eq", "in"):
        values = predicate.value if predicate.test == "in" else [predicate.value]
        range_checks = (
            filters.all_of(file_stats, [(min_col, "le", value), (max_col, "ge", value)])
            for value in values
        )
        return array_contains(array(lit(False), *range_checks), True)
    bound_col = {"lt": min_col, "le": min_col, "gt": max_col, "ge": max_col}.get(
        predicate.test
    )
    return (
        predicate._replace(column=bound_col).condition(file_stats)
        if bound_col
        else lit(True)
    )


def _files_with_keys(
    file_stats: DataFrame, layout: _Layout, keys: DataFrame
) -> DataFrame:
    """Return the files that may contain ``keys``, aggregating keys to one range per cell to keep the broadcast small."""
    (column,) = keys.columns
    min_col, max_col = layout.bounds(column)
    key_ranges = layout.with_cells(
        keys.toDF("key"), {"key_cell": (column, "key")}
    ).groupBy("key_cell")
    key_ranges = key_ranges.agg(F.min("key").alias("first"), F.max("key").alias("last"))
    file_cells = layout.with_cells(
        file_stats, {"low": (column, min_col), "high": (column, max_col)}
    )
    file_cells = file_cells.withColumn("cell", explode(sequence("low", "high")))
    overlaps = F.expr(f"cell = key_cell AND first <= {max_col} AND last >= {min_col}")
    return (
        file_cells.join(broadcast(key_ranges), overlaps, "left_semi")
        .select(*FILE_COLUMNS)
        .distinct()
    )


class ClusteredTable:
    """A versioned, clustered copy of a table."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._versions = Versions(spark, root)

    def write(
        self, df: DataFrame, columns: Sequence[str], rows_per_file: int = ROWS_PER_FILE
    ) -> ClusteredTable:
        """Write all rows unchanged as a new version, with one shuffle. Readers see the previous version until it commits.

        The first of the clustering ``columns`` is treated as a key and gets Bloom filters. Rows with identical
        clustering values are still spread across files, so hot keys do not cause task skew.
        """
        if not 0 < len(set(columns)) == len(columns) <= MAX_COLUMNS or not set(
            columns
        ) <= set(df.columns):
            raise ValueError(
                f"name 1 to {MAX_COLUMNS} of the columns {', '.join(df.columns)}"
            )
        n_rows = df.count()
        n_files = max(
            1,
            math.ceil(n_rows / rows_per_file),
            min(MIN_FILES, n_rows // MIN_ROWS_PER_FILE),
        )
        bits = min(
            MAX_CELL_BITS, math.ceil(math.log2(n_files * CELLS_PER_FILE) / len(columns))
        )
        layout = _Layout(
            df.schema.jsonValue(), bits, _quantiles(df, columns, n_rows, 2**bits)
        )

        cell_cols = list(layout.own_cells)
        keyed_df = layout.with_cells(df, layout.own_cells).select(
            struct(*map(quoted, df.columns)),
            _strip_sort_key(cell_cols, bits, n_files),
            _z_value(cell_cols, bits),
            spark_partition_id(),
        )
        sort_cols = ["z", *(col("row")[name] for name in columns)]
        partitioned_df = keyed_df.toDF("row", "place", "z", "split").repartitionByRange(
            n_files, "place", *sort_cols, "split"
        )
        sorted_df = partitioned_df.sortWithinPartitions(*sort_cols).select("row.*")
        with self._versions.writing() as version:
            bloom_options = {
                f"parquet.bloom.filter.enabled#{columns[0]}": True,
                "parquet.bloom.filter.adaptive.enabled": True,
            }
            sorted_df.write.options(**bloom_options).parquet(
                table_path(version.folder, "rows")
            )
            size = self._list_files(version.folder, layout)
            Folder(self._spark, version.folder).create(
                LAYOUT_FILE, json.dumps(layout._replace(size=size)._asdict())
            )
        return self

    def _list_files(self, folder: str, layout: _Layout) -> list[int]:
        """Read back the data files, write their statistics and return the total file, row and byte counts.

        A file may extend into the next strip, so it gets one row of min/max statistics per coarse tile it overlaps.
        """
        min_max_exprs = (
            agg_func(quoted(column)).alias(name)
            for column in layout.cuts
            for agg_func, name in zip((F.min, F.max), layout.bounds(column))
        )
        fine_bits = int(math.log2(CELLS_PER_FILE)) // len(layout.cuts)
        stored_df = self._read(layout, [table_path(folder, "rows")]).select(
            "_metadata", *map(quoted, layout.cuts)
        )
        tiles = layout.with_cells(stored_df, layout.own_cells, coarser_by=fine_bits)
        tiles = tiles.groupBy(
            "_metadata.file_name", "_metadata.file_size", *layout.own_cells
        )
        file_stats = tiles.agg(*min_max_exprs, count("*").alias("n_rows")).drop(
            *layout.own_cells
        )
        file_stats = file_stats.withColumn(
            "n_rows", F.sum("n_rows").over(Window.partitionBy("file_name"))
        )
        file_sizes = (
            write_tables(self._spark, {"files": file_stats}, folder)["files"]
            .select(*FILE_COLUMNS)
            .distinct()
        )
        return [
            total or 0
            for total in file_sizes.selectExpr(
                "count(*)", "sum(n_rows)", "sum(file_size)"
            ).first()
        ]

    def lookup(
        self, where: Iterable[Sequence] = (), keys: DataFrame | None = None
    ) -> Lookup:
        """Return the rows matching all filters, along with scan statistics, which are also logged.

        ``keys`` has a single column, named after a table column, and restricts the result to rows with those values.
        Comparisons, IN lists and keys on clustering columns prune files. Other filters apply only at row level.
        """
        folder, where = self._versions.latest().folder, [
            Filter(*filter_args) for filter_args in where
        ]
        layout = _Layout(**json.loads(Folder(self._spark, folder).read(LAYOUT_FILE)))
        file_stats = self._spark.read.schema(layout.files_schema).parquet(
            table_path(folder, "files")
        )
        file_stats = file_stats.where(
            reduce(
                operator.and_,
                (
                    _may_contain_matches(file_stats, layout, predicate)
                    for predicate in where
                ),
                lit(True),
            )
        )
        if keys is not None and keys.columns[0] in layout.cuts:
            file_stats = _files_with_keys(file_stats, layout, keys)
        # Collects only a few rows per file, comparable to the file listing of a regular scan.
        files_to_scan = sorted(set(file_stats.select(*FILE_COLUMNS).collect()))
        n_rows = sum(file.n_rows for file in files_to_scan)
        n_bytes = sum(file.file_size for file in files_to_scan)
        scan_stats = ScanStats(len(files_to_scan), n_rows, n_bytes, *layout.size)
        log.info("a lookup in %s opens %s", folder, scan_stats)

        df = self._read(
            layout,
            [
                f"{table_path(folder, 'rows')}/{file.file_name}"
                for file in files_to_scan
            ],
        )
        df = filters.apply_filters(df, where)
        return Lookup(
            df if keys is None else salted_join(df, keys.distinct(), keys.columns),
            scan_stats,
        )

    def _read(self, layout: _Layout, paths: Sequence[str]) -> DataFrame:
        return self._spark.read.schema(StructType.fromJson(layout.schema)).parquet(
            *paths
        )
