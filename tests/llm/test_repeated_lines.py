"""Test cross-document line deduplication against a reference implementation. All texts are synthetic."""

import random
import string
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from pressmark.llm import jobs, repeated_lines
from pressmark.llm.plain_sql import REPEATED_LINE_COUNTS
from pressmark.llm.repeated_lines import remove_repeated_lines
from pressmark.session import settings
from tests.llm.support import assert_matches_corpus_sql, make_dataframe, prose
from tests.support import sort_rows, physical_plan, collect_tuples

NOTICE = "All rights are reserved here."
RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")


def reference_deduplicate_lines(
    rows: list[tuple], min_documents: int = 3, min_length: int = 20
) -> list[tuple]:
    def normalize(line: str) -> str:
        return line.strip(string.whitespace).encode().lower().decode()

    doc_ids_by_line, results = defaultdict(set), []
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    canonical_doc_ids = {
        line: max(ids - {None})
        for line, ids in doc_ids_by_line.items()
        if len(ids) >= min_documents and len(line) >= min_length
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if canonical_doc_ids.get(normalize(line), doc_id) == doc_id
        ]
        results.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return sort_rows(results)


def test_keeps_repeated_line_only_in_document_with_highest_id(spark):
    rare_line = "This line is in only two documents."
    rows = [
        (1, f"Menu\n{NOTICE}\n{rare_line}\n{rare_line}\n"),
        (2, f"\t{NOTICE.upper()} \r"),
        (3, f"Menu\n{rare_line}"),
        (4, f"{NOTICE}\nMenu\n {NOTICE}"),
        (5, None),
    ]
    assert collect_tuples(
        remove_repeated_lines(make_dataframe(spark, rows)), *RESULT_COLUMNS
    ) == [
        (1, f"Menu\n{rare_line}\n{rare_line}\n", 5, 1),
        (2, "", 1, 1),
        (3, f"Menu\n{rare_line}", 2, 0),
        (4, f"{NOTICE}\nMenu\n {NOTICE}", 3, 0),
        (5, "", 1, 0),
    ]


@pytest.mark.parametrize(
    ("broadcast_bytes", "limits"), [("10m", (3, 20)), ("-1", (3, 20)), ("10m", (2, 0))]
)
def test_edge_cases_match_reference(spark, broadcast_bytes, limits):
    rng = random.Random(1)
    line_pool = (
        [prose(rng, rng.randint(1, 8)) for _ in range(250)]
        + [NOTICE] * 120
        + ["", " ", "\xa0" + NOTICE]
    )
    line_pool += [
        "\U0001f600" * 19,
        "\U0001f600" * 20,
        "É" * 20,
        "é" * 20,
        "x" * 19 + " ",
    ] * 4

    def generate_line() -> str:
        return rng.choice(["", "", " \x0b"]) + rng.choice([str, str, str.upper])(
            rng.choice(line_pool)
        )

    rows = [
        (doc_id, "\n".join(generate_line() for _ in range(rng.randint(1, 9))))
        for doc_id in [None, None, 7, *range(-5, 150)]
    ]
    rows += [
        rows[9],
        rows[9],
        (200, None),
        (201, ""),
        (202, "\n\n"),
        (-9, f"{NOTICE}\nkept\n" * 50_000),
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}):
        assert collect_tuples(
            remove_repeated_lines(make_dataframe(spark, rows), *limits), *RESULT_COLUMNS
        ) == reference_deduplicate_lines(rows, *limits)


def test_preserves_extra_columns_and_handles_empty_input(spark):
    conflicting_columns = {
        name: lit("extra")
        for name in ("identity", "lines", "dropped", "position", "n_lines")
    }
    docs_df = make_dataframe(
        spark, [(doc_id, NOTICE) for doc_id in range(3)]
    ).withColumns(conflicting_columns)
    result_df = remove_repeated_lines(docs_df)
    assert result_df.columns == [*docs_df.columns, "n_dropped"]
    assert {row[2:-1] for row in collect_tuples(result_df)} == {
        ("extra",) * (len(docs_df.columns) - 3) + (1,)
    }
    assert collect_tuples(remove_repeated_lines(make_dataframe(spark, []))) == []


def test_job_matches_reference_sql_without_python_workers(spark, small):
    result_df = jobs.measure_repeated_lines(spark, small)
    assert_matches_corpus_sql(result_df, small, REPEATED_LINE_COUNTS)
    assert result_df.where("n_dropped > 0").count() > 10
    docs_df = spark.read.parquet(f"{small}/documents.parquet")
    for df in (
        result_df,
        repeated_lines._hashed_lines(docs_df, 20),
        repeated_lines._dropped_positions(docs_df, 3, 20),
    ):
        assert not any(
            keyword in physical_plan(df) for keyword in ("Python", "Arrow", "Pandas")
        )
