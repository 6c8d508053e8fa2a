"""Tests for conversation repair against enumeration and a reference implementation. All chat turns are synthetic."""

import hashlib
import random
from itertools import product

import pytest

from pressmark.llm import audit_paths, jobs
from pressmark.llm.audit_paths import END, START, EditScript, EditCosts
from pressmark.llm.conversations import ConversationRepair
from pressmark.session import settings
from tests.llm import plain_repair
from tests.llm.support import make_dataframe
from tests.support import physical_plan, read_rows, collect_tuples

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLES = (
    ["user"] * 5
    + ["assistant"] * 5
    + ["system", "system", "tool", "agent", "User", "", None]
)
TEXTS = [
    "Hi.",
    "Hi. \t\r\n",
    "Hi",
    "Why?",
    "No!\x0b",
    "a. b",
    "é.\xa0",
    "\U0001f600",
    "\xa0",
    " \n",
    "",
    None,
]


def best(roles: str, faults: str) -> tuple[int, str]:
    cost, script = audit_paths.find_min_cost_paths(roles, faults, START, EditCosts())[
        END
    ]
    return cost, str(script)


def shape(rng: random.Random, length: int) -> tuple[str, str]:
    roles = rng.choices(rng.choice(["u", "ua", "uuaas?"]), k=length)
    return "".join(roles), "".join(rng.choices("------tbd", k=length))


def assert_matches_reference_repair(
    repair: ConversationRepair, rows: list[tuple]
) -> None:
    conv_ids = sorted({row[0] for row in rows} - {None})
    expected = {
        key: plain_repair.repair([row[1:] for row in rows if row[0] == key])
        for key in conv_ids
    }
    assert collect_tuples(repair.report()) == [
        (key, *expected[key][0]) for key in conv_ids
    ]
    messages = [
        (key, turn, *message)
        for key in conv_ids
        for turn, message in enumerate(expected[key][1])
    ]
    assert (
        collect_tuples(repair.messages(), "conv_id", "turn", "role", "text") == messages
    )


def test_min_cost_edit_script_matches_enumeration():
    rng = random.Random(1)
    cases = [
        ("".join(roles), "".join(faults))
        for roles in product("sua?", repeat=2)
        for faults in ("--", "t-", "-d")
    ]
    for roles, faults in [
        ("", ""),
        *cases,
        *(shape(rng, rng.randint(1, 3)) for _ in range(40)),
    ]:
        assert best(roles, faults) == plain_repair.solve_by_enumeration(roles, faults)


@pytest.mark.parametrize("modulus", [1, 3, audit_paths.HASH_MODULUS])
def test_hash_collisions_do_not_affect_ordering_or_edit_scripts(monkeypatch, modulus):
    monkeypatch.setattr(audit_paths, "HASH_MODULUS", modulus)
    rng, scripts = random.Random(2), [EditScript()]
    for _ in range(600):
        scripts.append(EditScript(rng.choice(scripts[-4:]), rng.choice("DK")))
    for left, right in (rng.choices(scripts, k=2) for _ in range(2000)):
        assert (left < right) == (str(left) < str(right))
    for roles, faults in (shape(rng, rng.randint(1, 120)) for _ in range(60)):
        assert best(roles, faults) == plain_repair.solve_by_dynamic_programming(
            roles, faults
        )


def test_merged_segments_match_unsegmented_edit_script():
    rng = random.Random(3)
    for _ in range(300):
        (roles, faults), size = shape(rng, rng.randint(1, 30)), rng.randint(1, 6)
        segments = [
            (roles[start : start + size], faults[start : start + size])
            for start in range(0, len(roles), size)
        ]
        steps = audit_paths.find_best_route(
            audit_paths.crossings(*segment, EditCosts()) for segment in segments
        )
        paths = [
            audit_paths.find_min_cost_paths(*segment, step.entry, EditCosts())[
                step.exit
            ]
            for segment, step in zip(segments, steps)
        ]
        assert (
            sum(step.cost for step in steps),
            "".join(str(path.audit) for path in paths),
        ) == best(roles, faults)


def test_repair_matches_hand_computed_example(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hi."),
        (1, 1, "user", "Hi."),
        (1, 4, "user", "Hello"),
    ]
    repair = ConversationRepair(
        make_dataframe(
            spark, [*rows, (2, None, "assistant", "Yes."), (3, 7, "user", None)], SCHEMA
        )
    )

    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    assert collect_tuples(
        repair.report(
            spark.createDataFrame([(3,), (4,), (4,), (None,)], "conv_id bigint")
        )
    ) == [
        (
            1,
            2,
            0,
            1,
            1,
            2,
            6,
            "KKDR",
            sha256_hex("system:Be brief.\nuser:Hi.\nassistant:Hello"),
        ),
        (2, 0, 0, 0, 0, 0, 2, "IK", sha256_hex("user:\nassistant:Yes.")),
        (3, 0, 1, 0, 0, 0, 3, "D", sha256_hex("")),
        (4, 0, 0, 0, 0, 0, 0, "", sha256_hex("")),
    ]
    assert collect_tuples(repair.messages().where("edit != 'K'")) == [
        (1, 2, "assistant", "Hello", "R", 4),
        (2, 0, "user", "", "I", None),
    ]
    assert physical_plan(repair.messages()).count("Exchange") == 1


@pytest.mark.parametrize(
    ("segment_rows", "broadcast_bytes"), [(512, "10m"), (5, "10m"), (2, "-1")]
)
def test_edge_cases_match_reference_with_and_without_segmentation(
    spark, segment_rows, broadcast_bytes
):
    rng = random.Random(4)

    def make_row(conv_id: int | None, turn_limit: int) -> tuple:
        text = (
            rng.choice(TEXTS) if rng.random() < 0.5 else f"Point {rng.randrange(200)}."
        )
        return (
            conv_id,
            rng.choice([None, *range(-2, turn_limit)]),
            rng.choice(ROLES),
            text,
        )

    rows = [
        make_row(conv_id, 9)
        for conv_id in [None, *range(80)]
        for _ in range(rng.randint(1, 9))
    ]
    rows += (
        [make_row(100, 300) for _ in range(400)]
        + [(101, None, "user", "Again.")] * 40
        + [(102, 0, None, None)] * 9
    )
    rows += [
        (103, 0, "user", "word " * 400_000 + "end?" + " " * 100_000),
        (103, 1, "assistant", ". " * 200_000 + "x"),
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}):
        assert_matches_reference_repair(
            ConversationRepair(
                make_dataframe(spark, rows, SCHEMA), segment_rows=segment_rows
            ),
            rows,
        )


def test_costs_determine_edits(spark):
    turns = spark.createDataFrame(
        [("a", 0, "user", "Hi.")], SCHEMA.replace("conv_id bigint", "conv_id string")
    )
    assert collect_tuples(ConversationRepair(turns).report(), "conv_id", "audit") == [
        ("a", "KI")
    ]
    assert collect_tuples(
        ConversationRepair(turns, EditCosts(insert=3)).report(), "conv_id", "audit"
    ) == [("a", "D")]
    with pytest.raises(ValueError, match="an insert must cost"):
        ConversationRepair(turns, EditCosts(insert=0))


def test_empty_input_returns_no_rows(spark):
    assert_matches_reference_repair(
        ConversationRepair(make_dataframe(spark, [], SCHEMA)), []
    )


def test_jobs_match_reference_and_produce_valid_conversations(spark, small):
    rows = [tuple(row.values()) for row in read_rows(small, "conversations")]
    expected = [
        (key, *plain_repair.repair([row[1:] for row in rows if row[0] == key])[0])
        for key, *_ in rows
    ]
    assert collect_tuples(jobs.audit_conversations(spark, small)) == sorted(
        set(expected)
    )
    assert (
        ConversationRepair(jobs.repair_conversations(spark, small))
        .report()
        .where("gaps + illegal > 0")
        .isEmpty()
    )
