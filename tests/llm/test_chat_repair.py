"""Test that chat repair yields valid role sequences at minimum cost without losing text. All turns are synthetic."""

import re
from itertools import product
from math import inf
from random import Random

import pytest
from pyspark.sql import functions as F

from ledgerpost.llm.chat_repair import ChatTemplate, repair_conversations
from ledgerpost.llm.queries import formatted_chats
from ledgerpost.llm.turn_automaton import (
    END,
    START,
    RepairCosts,
    Trellis,
    build_message_steps,
    get_steps_for_roles,
)
from tests.support import make_df, values

COMPACT_TEMPLATE = ChatTemplate(opening="[{role}:", closing="]", separator="+")
VALID_ROLE_PATTERN = re.compile("s?(ua)+")
ROLES = {"s": "system", "u": "user", "a": "assistant", "?": None}


def messages(spark, rows):
    return make_df(spark, "conv_id long, turn long, role string, text string", rows)


def make_chat(conv_id, roles):
    return [
        (conv_id, turn, ROLES[role_code], f"m{turn}")
        for turn, role_code in enumerate(roles)
    ]


def min_cost_by_brute_force(roles, costs, turns=""):
    """Return the minimum repair cost by trying every label, merge and turn insertion for each message."""
    insertions = ["", "s", "u", "a", "su", "ua", "au"]
    if not roles:
        return min(
            (
                costs.insert * len(inserted)
                for inserted in insertions
                if VALID_ROLE_PATTERN.fullmatch(turns + inserted)
            ),
            default=inf,
        )
    min_cost = inf
    for label in "sua":
        label_cost = (
            0
            if label == roles[0]
            else costs.label_unknown if roles[0] == "?" else costs.relabel
        )
        candidates = [
            (costs.insert * len(inserted), turns + inserted + label)
            for inserted in insertions
        ]
        for cost, prefix in candidates + [(costs.merge, turns)] * turns.endswith(label):
            if re.fullmatch("s?(ua)*u?", prefix):
                min_cost = min(
                    min_cost,
                    label_cost
                    + cost
                    + min_cost_by_brute_force(roles[1:], costs, prefix),
                )
    return min_cost


@pytest.mark.parametrize(
    "costs",
    [
        RepairCosts(),
        RepairCosts(merge=5, insert=1, relabel=9),
        RepairCosts(merge=4, insert=4, relabel=1),
    ],
)
def test_repair_cost_matches_brute_force_minimum(costs):
    steps = build_message_steps(costs)
    for roles in (
        roles for length in range(1, 5) for roles in product(ROLES, repeat=length)
    ):
        trellis = Trellis(
            START, [*get_steps_for_roles(map(ROLES.get, roles), steps), steps[END]]
        )
        assert trellis.costs[END] == min_cost_by_brute_force(roles, costs), roles


def test_merges_relabels_and_inserts_turns(spark):
    cases = {
        "sua": ("[system:m0][user:m1][assistant:m2]", 0, 0, 0),
        "uua": ("[user:m0+m1][assistant:m2]", 1, 0, 0),
        "a": ("[user:][assistant:m0]", 0, 0, 1),
        "s": ("[system:m0][user:][assistant:]", 0, 0, 2),
        "uasa": ("[user:m0][assistant:m1][user:m2][assistant:m3]", 0, 1, 0),
        "u?": ("[user:m0][assistant:m1]", 0, 1, 0),
    }
    rows = [
        row
        for conv_id, roles in enumerate(cases)
        for row in reversed(make_chat(conv_id, roles))
    ]
    repaired = sorted(
        repair_conversations(messages(spark, rows), template=COMPACT_TEMPLATE).collect()
    )
    assert [
        (row.text, row.n_merged, row.n_relabelled, row.n_inserted) for row in repaired
    ] == list(cases.values())


def test_handles_nulls_ties_duplicates_long_texts_and_column_collisions(spark):
    long_text = "é😀" * 200_000
    rows = [
        (1, 0, " Human", None),
        (1, None, "GPT", long_text),
        *[(1, 5, "tool", "x")] * 3,
        (None, 1, "user", "y"),
    ]
    rows += [(2, 0, "user", "b"), (2, 0, "system", "a")]
    colliding_df = messages(spark, rows).withColumns(
        dict.fromkeys(["count", "segment", "roles", "cost"], F.lit("x"))
    )

    repaired = {
        row.conv_id: row
        for row in repair_conversations(
            colliding_df, template=COMPACT_TEMPLATE
        ).collect()
    }

    assert (
        repaired[None].text == "[user:y][assistant:]"
        and repaired[2].text == "[system:a][user:b][assistant:]"
    )
    assert repaired[1].text.count("x") == 1 and repaired[1].roles == [
        "user",
        "assistant",
    ]
    assert repaired[1].text[slice(*repaired[1].assistant_spans[-1])] == long_text


def test_segmented_repair_preserves_cost_validity_and_message_order(cramped):
    rng = Random(1)
    rows = [
        row
        for conv_id in (None, 1, 2)
        for row in make_chat(conv_id, rng.choices("suuaa?", k=45))
    ] + make_chat(3, "ua")
    messages_df = messages(cramped, rows)
    unsegmented_costs = dict(
        values(
            repair_conversations(messages_df, template=COMPACT_TEMPLATE),
            "conv_id",
            "cost",
        )
    )

    all_segments = repair_conversations(
        messages_df, template=COMPACT_TEMPLATE, segment_turns=4
    ).collect()

    for conv_id, cost in unsegmented_costs.items():
        segments = sorted(
            (row for row in all_segments if row.conv_id == conv_id),
            key=lambda row: row.segment,
        )
        text = "".join(row.text for row in segments)
        assert [row.segment for row in segments] == list(range(len(segments))) and (
            len(segments) > 10
        ) == (conv_id != 3)
        assert sum(row.cost for row in segments) == cost
        assert VALID_ROLE_PATTERN.fullmatch(re.sub(r"\[(.)\w+:[m\d+]*]", r"\1", text))
        assert re.findall(r"m\d+", text) == [
            row[3] for row in rows if row[0] == conv_id
        ]


def test_empty_input_returns_no_conversations(spark):
    assert repair_conversations(messages(spark, [])).collect() == []


def test_formatted_chats_have_valid_roles_and_preserve_all_text(spark, sample_tables):
    chats = {
        row.conv_id: row for row in formatted_chats(spark, sample_tables).collect()
    }
    for row in chats.values():
        assert VALID_ROLE_PATTERN.fullmatch("".join(role[0] for role in row.roles))
        assert re.findall(r"<\|im_start\|>(\w+)\n", row.text) == row.roles
    for message in spark.read.parquet(
        f"{sample_tables}/conversations.parquet"
    ).collect():
        assert message.text in chats[message.conv_id].text
