"""Detect faults in conversations and repair their role order with minimum-cost edits.

Spark sorts the rows, flags their faults and applies the edits. :mod:`pressmark.llm.audit_paths` chooses the edits
from each row's one-letter role and fault codes. The unit of work is a *segment* of bounded length. Most conversations
fit in one segment, and their text is shuffled once. Longer ones are sorted and split across tasks. Each segment is
solved for every possible entry state, and only the solution costs are brought together to select one per segment.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    collect_list,
    expr,
    get,
    lit,
    posexplode,
    regexp_count,
    row_number,
    sha2,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    unhex,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type, to_arrow_type

from pressmark.functions.columns import alias_columns, evaluate_once
from pressmark.llm import audit_paths
from pressmark.llm.audit_paths import (
    BLANK,
    DUPLICATE,
    END,
    SOUND,
    START,
    TRUNCATED,
    EditCosts,
    SegmentPath,
)
from pressmark.operators.joins import (
    skew_aware_join,
    lookup,
    broadcast_if_small,
    salted_join,
    union_by_name,
)
from pressmark.operators.ordering import number_rows
from pressmark.scratch import materialize

SEGMENT_ROWS = 512
FAULT_FLAGS = {"blank": BLANK, "duplicate": DUPLICATE, "truncated": TRUNCATED}
INVALID_ROLE_PAIR = "(?=..)(?!su|ua|au)."
STEP_TYPE = pa.struct({"edit": "string", "row": "int32", "role": "string"})
SOLUTION_TYPE = pa.struct(
    {"cost": "int64", "audit": "string", "steps": pa.list_(STEP_TYPE)}
)
SEGMENT_PATHS_TYPE = pa.list_(pa.struct(dict.fromkeys(SegmentPath._fields, "int64")))


def _build_segments(rows: DataFrame, is_duplicate: Column, *keys: str) -> DataFrame:
    """Collect each segment's ``rows`` in order, and encode their ``roles`` and ``faults`` as one letter per row."""
    text = F.col("text")
    fault = (
        when(~text.rlike(r"\S"), BLANK)
        .when(is_duplicate, DUPLICATE)
        .when(text.rlike(r"(?s)\A(?>.*\S)(?<=[.!?])"), SOUND)
        .otherwise(TRUNCATED)
    )
    flagged = rows.select(
        *keys,
        struct(
            "turn", "role", "text", is_duplicate.alias("is_later"), fault.alias("fault")
        ),
    )
    grouped = (
        flagged.toDF(*keys, "row")
        .groupBy(*keys)
        .agg(sort_array(collect_list("row")).alias("rows"))
    )
    role_codes = expr(
        "transform(rows, row -> IF(left(row.role, 1) IN ('s', 'u', 'a'), left(row.role, 1), '?'))"
    )
    return grouped.withColumns(
        {"roles": array_join(role_codes, ""), "faults": array_join("rows.fault", "")}
    )


def _fold_segments(
    segments: DataFrame, fold: Callable[[Iterator[dict]], Iterable[dict]], **types: str
) -> DataFrame:
    """Stream each conversation's segments through ``fold`` in order. ``types`` is the schema of the rows it yields."""
    schema = pa.schema(
        {"conv_id": to_arrow_type(segments.schema["conv_id"].dataType), **types}
    )

    def fold_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        for conv_id, group in groupby(rows, itemgetter("conv_id")):
            yield pa.RecordBatch.from_pylist(
                [{"conv_id": conv_id, **row} for row in fold(group)], schema
            )

    ordered = segments.repartition("conv_id").sortWithinPartitions("conv_id", "segment")
    return ordered.mapInArrow(fold_partition, from_arrow_schema(schema))


def _route_segments(segments: Iterator[dict]) -> Iterator[dict]:
    segment_ids, offset = [], 0

    def read_paths(segment: dict) -> list[SegmentPath]:
        segment_ids.append(segment["segment"])
        return [SegmentPath(**path) for path in segment["crossings"]]

    for step, segment_id in zip(
        audit_paths.find_best_route(map(read_paths, segments)), segment_ids
    ):
        yield {
            "segment": segment_id,
            "entry": step.entry,
            "exit": step.exit,
            "offset": offset,
        }
        offset += step.n_messages


def _summarize_segments(segments: Iterator[dict]) -> Iterator[dict]:
    """Merge segment reports. SHA-256 is sequential, so the repaired text is hashed incrementally and not retained."""
    digest = hashlib.sha256()
    separator = ""
    cost = 0
    code_chunks = {"roles": [], "faults": [], "audit": []}
    for segment in segments:
        cost += segment["cost"]
        for name, chunks in code_chunks.items():
            chunks.append(segment[name])
        if segment["transcript"]:
            digest.update((separator + segment["transcript"]).encode())
            separator = "\n"
    codes = {name: "".join(chunks) for name, chunks in code_chunks.items()}
    yield {**codes, "cost": cost, "repaired_sha256": digest.hexdigest()}


def _whole(rows: DataFrame) -> DataFrame:
    """Build a single segment for each short conversation."""
    dedup_window = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    segments = _build_segments(
        rows.repartition("conv_id"), row_number().over(dedup_window) > 1, "conv_id"
    )
    return segments.withColumns(
        {"entry": lit(START), "exit": lit(END), "offset": lit(0).cast("bigint")}
    )


def _split(rows: DataFrame, segment_rows: int, costs: EditCosts) -> DataFrame:
    """Split long conversations into segments, each with its entry and exit states on the minimum-cost path."""

    @arrow_udf(from_arrow_type(SEGMENT_PATHS_TYPE))
    def find_paths(roles: pa.Array, faults: pa.Array) -> pa.Array:
        pairs = zip(roles.to_pylist(), faults.to_pylist())
        return pa.array(
            [list(map(tuple, audit_paths.crossings(*pair, costs))) for pair in pairs],
            SEGMENT_PATHS_TYPE,
        )

    # Use the input partition id as the last sort key, so that even exact duplicates are spread across tasks.
    tagged = rows.withColumn("split", spark_partition_id())
    numbered = number_rows(
        tagged, [F.col(name) for name in tagged.columns]
    ).withColumns(
        {
            "saying": unhex(sha2("text", 256)),
            "segment": expr(f"position DIV {segment_rows:d}"),
        }
    )
    dedup_keys = ["conv_id", "role", "saying"]
    occurrences = numbered.groupBy(*dedup_keys).agg(
        F.min("position").alias("first"), F.count("*").alias("n")
    )
    joined = salted_join(
        numbered, occurrences.where("n > 1").drop("n"), dedup_keys, "left"
    )
    segments = materialize(
        _build_segments(
            joined, expr("(position > first) IS TRUE"), "conv_id", "segment"
        )
    )
    paths = segments.select(
        "conv_id", "segment", find_paths("roles", "faults").alias("crossings")
    )
    routes = _fold_segments(
        paths,
        _route_segments,
        segment="int64",
        entry="int32",
        exit="int32",
        offset="int64",
    )
    return segments.join(broadcast_if_small(routes), ["conv_id", "segment"])


def _repair_segments(segments: DataFrame, costs: EditCosts) -> DataFrame:
    """Add each segment's ``cost``, ``audit`` and repaired ``messages``. Solutions are memoized within each batch."""

    @arrow_udf(from_arrow_type(SOLUTION_TYPE))
    def solve_batch(
        roles: pa.Array, faults: pa.Array, entries: pa.Array, exits: pa.Array
    ) -> pa.Array:
        @cache
        def solve(roles: str, faults: str, entry_state: int, exit_state: int) -> tuple:
            cost, edit_script = audit_paths.find_min_cost_paths(
                roles, faults, entry_state, costs
            )[exit_state]
            return (
                cost,
                str(edit_script),
                list(
                    audit_paths.apply_edit_script(roles, entry_state, str(edit_script))
                ),
            )

        return pa.array(
            list(
                map(
                    solve, *(col.to_pylist() for col in (roles, faults, entries, exits))
                )
            ),
            SOLUTION_TYPE,
        )

    def build_message(step: Column) -> Column:
        row = get("rows", step["row"])
        role = coalesce(step["role"], row["role"])
        text = coalesce(row["text"], lit(""))
        return struct(
            *alias_columns(
                {
                    "role": role,
                    "text": text,
                    "edit": step["edit"],
                    "former_turn": row["turn"],
                }
            )
        )

    solved = segments.withColumn(
        "solution", evaluate_once(solve_batch("roles", "faults", "entry", "exit"))
    )
    messages = transform("solution.steps", build_message).alias("messages")
    return solved.select(
        *segments.drop("rows").columns, "solution.cost", "solution.audit", messages
    )


class ConversationRepair:
    """Compute the minimum-cost repair of every conversation in a table of (conv_id, turn, role, text).

    Rows are ordered by turn, nulls first, with ties broken by role and then text. A row gets the first fault that
    applies: *blank* if it has only ASCII whitespace, *duplicate* if an earlier row has the same role and text, and
    *truncated* if it does not end in one of ``.!?``. Blank and duplicate rows must be deleted, so only the first
    occurrence of a repeated row is kept. Roles are identified by their first letter. Ties between equal-cost edit
    scripts are broken by ASCII order.

    A null role or text is replaced with a single space. Rows with a null ``conv_id`` are dropped, other columns are
    ignored, and empty input produces empty output. Texts are never truncated. A task holds the texts of
    ``segment_rows`` rows at a time; this setting does not affect the results.
    """

    def __init__(
        self,
        turns: DataFrame,
        costs: EditCosts = EditCosts(),
        segment_rows: int = SEGMENT_ROWS,
    ):
        if min(costs) < 0 or costs.insert < 1 or segment_rows < 1:
            raise ValueError(
                "no cost may be negative, an insert must cost something, and a segment needs a row"
            )
        filled_cols = (
            coalesce(name, lit(" ")).alias(name) for name in ("role", "text")
        )
        rows = turns.select(
            "conv_id", F.col("turn").cast("bigint"), *filled_cols
        ).where("conv_id IS NOT NULL")
        long_convs = broadcast_if_small(
            rows.groupBy("conv_id").count().where(F.col("count") > segment_rows)
        )
        self._turns = rows.select("conv_id", "turn")
        self._split = None
        if not long_convs.isEmpty():
            long_conv_rows = skew_aware_join(rows, long_convs, "conv_id").drop("count")
            self._split = _repair_segments(
                _split(long_conv_rows, segment_rows, costs), costs
            )
            rows = (
                lookup(rows, long_convs, "conv_id").where("count IS NULL").drop("count")
            )
        self._whole = _repair_segments(_whole(rows), costs)

    def messages(self) -> DataFrame:
        """Return the repaired conversations as (conv_id, turn, role, text, edit, former_turn), with 0-based turns."""
        parts = (
            part.select("conv_id", "offset", "messages")
            for part in filter(None, (self._whole, self._split))
        )
        exploded = union_by_name(parts).select(
            "conv_id", "offset", posexplode("messages").alias("place", "message")
        )
        return exploded.select("conv_id", expr("offset + place AS turn"), "message.*")

    def report(self, expected: DataFrame | None = None) -> DataFrame:
        """Return (conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256) per conversation.

        ``gaps`` counts missing turn numbers and ``illegal`` counts invalid role transitions between adjacent rows.
        The hash covers the repaired ``role:text`` lines. Every ``conv_id`` in ``expected`` is also reported, as an
        empty conversation if it has no rows.
        """
        summary_cols = ("conv_id", "roles", "faults", "audit", "cost")
        transcript = expr(
            r"array_join(transform(messages, it -> it.role || ':' || it.text), '\n')"
        )
        repaired = self._whole.select(
            *summary_cols, sha2(transcript, 256).alias("repaired_sha256")
        )
        if self._split is not None:
            segments = self._split.select(
                *summary_cols, "segment", transcript.alias("transcript")
            )
            types = dict.fromkeys(
                ("roles", "faults", "audit", "repaired_sha256"), "string"
            )
            repaired = repaired.unionByName(
                _fold_segments(segments, _summarize_segments, cost="int64", **types)
            )

        turns = self._turns
        if expected is not None:
            turns = turns.unionByName(
                expected.select("conv_id").dropna(), allowMissingColumns=True
            )
        gaps = turns.groupBy("conv_id").agg(
            expr("max(turn) - min(turn) + 1 - count(DISTINCT turn) AS gaps")
        )
        counts = {
            "gaps": F.col("gaps"),
            **{
                name: regexp_count("faults", lit(code))
                for name, code in FAULT_FLAGS.items()
            },
            "illegal": regexp_count("roles", lit(INVALID_ROLE_PAIR)),
            "cost": F.col("cost"),
        }
        return gaps.join(repaired, "conv_id", "left").select(
            "conv_id",
            *(
                zeroifnull(count).cast("bigint").alias(name)
                for name, count in counts.items()
            ),
            expr("coalesce(audit, '') AS audit"),
            expr("coalesce(repaired_sha256, sha2('', 256)) AS repaired_sha256"),
        )
