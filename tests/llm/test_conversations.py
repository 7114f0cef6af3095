"""Test conversation repair against a reference search over edit scripts. All turns are synthetic."""

import random
from collections import defaultdict

import pytest

from erstwhile.llm import parallel_viterbi
from erstwhile.llm import turn_grammar as grammar
from erstwhile.llm.cluster import stage
from erstwhile.llm.conversations import repair_conversations
from tests.llm import plain_structure as plain
from tests.llm.corpus import LONG_TEXT, as_multiset, with_clashing_columns

EDGE_CASE_TURNS = [
    (None, 0, "user", "Nameless?"),
    (None, 1, "assistant", "Yes."),
    (-1, None, None, None),
    (-2, None, "user", "Before the first. \t\n"),
    (-2, 3, "assistant", LONG_TEXT),
    (-2, 3, "assistant", LONG_TEXT),
    (-2, 3, "admin", "Größe 東京\x00!"),
    (-2, 9, "", "No role."),
    (-3, 0, "system", "Alone."),
    *[(-4, 1, "user", "Again.")] * 12,
]


def make_turns_df(spark, rows, id_type="bigint"):
    schema = f"conv_id {id_type}, turn int, role string, text string"
    return with_clashing_columns(spark.createDataFrame(rows, schema))


def random_turns(seed, num_conversations):
    rng, rows = random.Random(seed), []
    for conv_id in range(num_conversations):
        for turn in range(rng.choice((1, 2, 3, 5, 9, 30))):
            expected_role = ("user", "assistant")[turn % 2]
            role = rng.choice([expected_role] * 4 + ["user", "system", "tool", None])
            text = rng.choice(
                [f"Turn {turn}."] * 5 + [f"Cut {turn}", "Same!", " ", None]
            )
            rows.append(
                (conv_id, rng.choice([turn] * 8 + [turn + 2, None]), role, text)
            )
    return rows


def expected(rows):
    conversations = defaultdict(list)
    for conv_id, *turn in rows:
        conversations[conv_id].append(turn)
    return {
        conv_id: plain.repair_conversation(turns)
        for conv_id, turns in conversations.items()
    }


def test_single_chunk_best_path_matches_reference():
    rng = random.Random(0)
    for _ in range(600):
        codes = "".join(rng.choices(grammar.CODES, k=rng.randrange(8)))
        texts = [
            "" if c == "-" else f"{n}{'.' * c.islower()}" for n, c in enumerate(codes)
        ]
        report, _ = plain.repair_conversation(zip(range(8), codes.lower(), texts))
        steps, _ = grammar.trace_best_path(
            codes, grammar.START, grammar.TERMINAL_COST_INDEX, True
        )
        assert (sum(s.cost for s in steps), "".join(s.edit for s in steps)) == report[
            5:7
        ]


@pytest.mark.parametrize("chunk_rows", [2, 128])
def test_repair_is_independent_of_chunk_size_and_handles_edge_cases(spark, chunk_rows):
    rows = random_turns(chunk_rows, 80) + EDGE_CASE_TURNS
    repair = repair_conversations(make_turns_df(spark, rows), chunk_rows)
    reference = expected(rows)
    assert as_multiset(repair.report()) == as_multiset(
        (key, *report) for key, (report, _) in reference.items()
    )
    assert as_multiset(repair.turns()) == as_multiset(
        (key, index, *turn)
        for key, (_, turns) in reference.items()
        for index, turn in enumerate(turns)
    )


@pytest.mark.parametrize(
    "codes, most_stages", [("uauaua", 3), ("uuu", 20), ("---", 20)]
)
def test_stitches_long_chain_within_stage_limit(spark, codes, most_stages):
    """Worst case: the initial guess, five passes, and setup plus six doublings per direction."""
    chain = ["su", *[codes] * 62, "u"]
    rows = [
        (n, n - 1 if n else None, n + 1 if n < 63 else None, c)
        for n, c in enumerate(chain)
    ]
    schema = "chunk long, predecessor long, successor long, codes string"
    stages = []

    def record_stage(df):
        stages.append(stage(df))
        return stages[-1]

    stitched_df = parallel_viterbi.stitch_chunks(
        spark.createDataFrame(rows, schema), record_stage
    )
    edits = [
        step.edit
        for row in stitched_df.orderBy("chunk").collect()
        for step in grammar.trace_best_path(
            row.codes, row.entry_state, row.exit_costs, not row.successor
        )[0]
    ]
    expected_steps, _ = grammar.trace_best_path(
        "".join(chain), grammar.START, grammar.TERMINAL_COST_INDEX, True
    )
    assert edits == [step.edit for step in expected_steps]
    assert len(stages) <= most_stages


def test_edits_include_source_turn_and_fault(spark):
    rows = [
        ("a", 4, "user", "Hello?"),
        ("a", 5, "user", "Hello?"),
        ("a", 6, "user", "Well"),
    ]
    edits_df = repair_conversations(make_turns_df(spark, rows, "string")).edits()
    assert as_multiset(edits_df) == [
        ("a", 0, "K", 0, 4, None, "user", "Hello?"),
        ("a", 1, "D", 3, 5, "duplicate", "user", "Hello?"),
        ("a", 2, "R", 3, 6, "truncated", "assistant", "Well"),
    ]


def test_handles_empty_input(spark):
    repair = repair_conversations(make_turns_df(spark, []))
    assert as_multiset(repair.report()) == as_multiset(repair.turns()) == []
