"""Test conversation repair against an exhaustive search of edit sequences. All chat turns are synthetic."""

import random
import re
from itertools import product

import pytest

from gastally.llm.conversations import repair_conversations
from tests.compare import assert_rows_match, to_sorted_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, create_df
from tests.llm.plain_repair import (
    find_min_cost_repair,
    find_violations,
    build_repair_reports,
)

MESSAGES_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
MESSAGE_KINDS = [
    (role, end) for role in ("system", "user", "assistant", "tool") for end in (".", "")
] + [("user", None)]


def make_conversation(kinds):
    return [
        (role, "" if end is None else f"Line {turn}{end}")
        for turn, (role, end) in enumerate(kinds)
    ]


def generate_messy_rows(seed, conv_id, num_messages):
    rng = random.Random(seed)
    roles = ["user", "assistant"] * 6 + [
        "system",
        "tool",
        "User",
        "",
        None,
        "übersetzer",
        "agent",
    ]
    texts = [*EDGE_CASE_TEXTS, "Yes.", "Yes. \n", "Why? ", "Ends in a hard space.\xa0"]
    for i in range(num_messages):
        text = (
            rng.choice(texts) if rng.random() < 0.3 else f"Line {i}{rng.choice('.!? ')}"
        )
        row = (
            conv_id,
            rng.choice([None, rng.randrange(-5, 2 * num_messages), *[i] * 8]),
            rng.choice(roles),
            text,
        )
        yield from [row] * rng.choice([1, 1, 1, 1, 2, 5])


def test_reference_repair_matches_exhaustive_search():
    inserts = [
        (0, "", ""),
        (2, "I", "u"),
        (2, "I", "a"),
        (4, "II", "ua"),
        (4, "II", "au"),
    ]
    for messages in (
        make_conversation(kinds)
        for length in (1, 2)
        for kinds in product(MESSAGE_KINDS, repeat=length)
    ):
        choices = [inserts]
        for (role, _), violation in zip(messages, find_violations(messages)):
            keep_or_relabel = [
                (bool(violation), "K", role[0]),
                (2 + bool(violation), "R", "u"),
                (2 + bool(violation), "R", "a"),
            ]
            choices += [
                [(3, "D", ""), *(keep_or_relabel if violation != "blank" else [])],
                inserts,
            ]
        sequences = (zip(*steps) for steps in product(*choices))
        repairs = [
            (sum(costs), "".join(edits), "".join(roles))
            for costs, edits, roles in sequences
        ]
        assert (
            min(r for r in repairs if re.fullmatch("(s?(ua)+)?", r[2]))[:2]
            == find_min_cost_repair(messages)[:2]
        )


def test_report_matches_reference_for_all_short_and_random_long_conversations(spark):
    rng = random.Random(1)
    patterns = [
        kinds
        for length in range(1, 5)
        for kinds in product(MESSAGE_KINDS, repeat=length)
    ]
    patterns += [rng.choices(MESSAGE_KINDS, k=rng.randint(5, 40)) for _ in range(1000)]
    rows = [
        (n, turn, *message)
        for n, kinds in enumerate(patterns)
        for turn, message in enumerate(make_conversation(kinds))
    ]
    assert_rows_match(
        repair_conversations(create_df(spark, rows, MESSAGES_SCHEMA)).report(),
        build_repair_reports(rows),
    )


def test_repair_matches_hand_computed_example(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 2, "assistant", "Hello!"),
        (1, 3, "user", "Is it late"),
        (1, 4, "user", "Is it late"),
        (1, 5, "user", "It is noon."),
        (1, 7, "assistant", " \n"),
        (1, 8, "user", "Thanks."),
    ]
    repair = repair_conversations(create_df(spark, rows, MESSAGES_SCHEMA))
    # KIKKDIKDR, KIKKDRDKI and RKDDKDR tie on cost; the lexicographically smallest edit sequence is chosen.
    assert repair.report().first()[1:-1] == (2, 1, 1, 1, 3, 13, "KIKDDKDR")
    assert to_sorted_tuples(repair.messages(), "turn role text") == [
        (0, "system", "Be brief."),
        (1, "user", ""),
        (2, "assistant", "Hello!"),
        (3, "user", "It is noon."),
        (4, "assistant", "Thanks."),
    ]
    assert to_sorted_tuples(
        repair.edits().where("edit IN ('D', 'R')"), "turn edit fault"
    ) == [
        (3, "D", "truncated"),
        (4, "D", "duplicate"),
        (7, "D", "blank"),
        (8, "R", None),
    ]


@pytest.mark.parametrize(
    "sizes", [{}, {"segment_rows": 1}, {"segment_rows": 23, "segment_bytes": 150}]
)
def test_edge_case_rows_match_reference_regardless_of_segment_size(spark, sizes):
    rows = [row for seed in range(30) for row in generate_messy_rows(seed, seed, seed)]
    rows += [
        *generate_messy_rows(-1, None, 40),
        *generate_messy_rows(-2, 100, 500),
        *[(100, 7, "user", "Again.")] * 300,
    ]
    rows += [(101, turn, "user", "Far apart.") for turn in (-(2**63), 0, 2**63 - 1)]
    rows += [
        (102, 0, "user", "long " * 200_000),
        (102, 1, "assistant", "long " * 200_000 + "."),
    ]
    rows += [(103, None, None, None)]
    conflicting_cols = [
        f"1 AS {name}"
        for name in ("segment", "times", "fault", "digest", "count", "position", "cost")
    ]
    messages_df = create_df(spark, rows, MESSAGES_SCHEMA).selectExpr(
        "*", *conflicting_cols
    )
    repair = repair_conversations(messages_df, **sizes)
    expected = list(build_repair_reports(rows))
    assert_rows_match(repair.report(), expected)
    assert_rows_match(
        repair.messages().selectExpr(
            "conv_id", "turn", "concat(role, ':', text) AS line"
        ),
        [
            report | {"turn": turn, "line": line}
            for report in expected
            for turn, line in enumerate(report["lines"])
        ],
    )


def test_segment_row_limit_applies_when_turns_are_null(spark):
    rows = [(1, None, ("user", "assistant")[i % 2], f"Line {i}.") for i in range(600)]
    repair = repair_conversations(
        create_df(spark, rows, MESSAGES_SCHEMA), segment_rows=50
    )
    segment_sizes_df = repair.edits().where("edit != 'I'").groupBy("segment").count()
    assert max(row["count"] for row in segment_sizes_df.collect()) <= 50
    assert_rows_match(repair.report(), build_repair_reports(rows))


def test_empty_input_returns_empty_output(spark):
    repair = repair_conversations(create_df(spark, [], MESSAGES_SCHEMA))
    assert [
        df.collect() for df in (repair.report(), repair.messages(), repair.edits())
    ] == [[], [], []]
