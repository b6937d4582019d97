"""Minimum-cost repair of conversation role sequences, and rendering with a chat template.

Very long conversations are split into segments. For each segment, the minimum cost between every pair of
automaton states is computed. A second dynamic program over those costs picks the boundary states, so each
segment can be repaired independently. The total repair cost equals that of the unsplit conversation.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerpost.llm.turn_automaton import (
    ASSISTANT,
    END,
    START,
    STATES,
    RepairCosts,
    Move,
    Trellis,
    build_message_steps,
    get_steps_for_roles,
)
from ledgerpost.operators.joins import lookup_join
from ledgerpost.operators.windows import build_global_group, running
from ledgerpost.workspace import stage

_MESSAGE_SORT_COLUMNS = ("has_no_turn", "turn", "role", "text_hash")
_STATE_PAIRS = list(product(STATES, STATES))
_SEGMENT_BATCH_SIZE = 256
_RENDERED_SCHEMA = """
    conv_id long, segment long, text string, assistant_spans array<struct<start: long, stop: long>>,
    roles array<string>, n_merged int, n_relabelled int, n_inserted int, cost double
"""


@dataclass(frozen=True)
class ChatTemplate:
    """The prefix and suffix of each turn, and the separator between merged messages. Defaults to ChatML."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    separator: str = "\n\n"


def repair_conversations(
    messages: DataFrame,
    costs: RepairCosts = RepairCosts(),
    template: ChatTemplate = ChatTemplate(),
    segment_turns: int = 1024,
) -> DataFrame:
    """Repair and render ``messages(conv_id, turn, role, text)``, returning one row per conversation and ``segment``.

    Each row has the rendered ``text``, the ``assistant_spans`` to train on (one per message, as code point
    offsets), the ``roles`` of the turns that start in it, and its repair counts and ``cost``. Only
    conversations with more than ``segment_turns`` messages span multiple rows; concatenating their texts
    in ``segment`` order gives the full conversation.

    Messages are ordered by turn, nulls last, with ties broken by role and text hash. Duplicate rows are
    removed. A null or unknown role gets the best-fitting label. Null text is treated as empty, and long
    text is never truncated. Rows with a null ``conv_id`` form one conversation. Ties between equal-cost
    repairs are broken deterministically. Other columns are ignored, and empty input returns no rows.
    """
    normalized = messages.selectExpr(
        "CAST(conv_id AS long) AS conv_id",
        "turn IS NULL AS has_no_turn",
        "turn",
        "lower(trim(role)) AS role",
        "xxhash64(coalesce(text, '')) AS text_hash",
        "coalesce(text, '') AS text",
    )
    long_conv_ids = stage(
        normalized.groupBy("conv_id")
        .count()
        .where(F.col("count") > segment_turns)
        .select("conv_id")
    )
    short_convs = _aggregate_messages(
        lookup_join(normalized, long_conv_ids.join_side(), ["conv_id"], "left_anti"),
        "conv_id",
    )
    segments = short_convs.withColumns(
        {"segment": F.lit(0).cast("long"), "entry": F.lit(START), "exit": F.lit(END)}
    )
    if long_conv_ids.count:
        long_conv_segments = _split_into_segments(
            lookup_join(
                normalized, long_conv_ids.join_side(), ["conv_id"], "left_semi"
            ),
            segment_turns,
            costs,
        )
        segments = segments.unionByName(long_conv_segments)
    arrow_schema = to_arrow_schema(StructType.fromDDL(_RENDERED_SCHEMA))

    def render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps = build_message_steps(costs)
        for segment_batch in _iter_segment_batches(batches):
            yield pa.RecordBatch.from_pylist(
                [
                    _render_segment(segment, steps, template)
                    for segment in segment_batch
                ],
                arrow_schema,
            )

    return segments.mapInArrow(render_batches, _RENDERED_SCHEMA)


def _aggregate_messages(messages: DataFrame, *keys: str) -> DataFrame:
    """Collect each group's distinct messages into ordered ``roles`` and ``texts`` arrays."""
    sorted_messages = F.sort_array(
        F.collect_set(F.struct(*_MESSAGE_SORT_COLUMNS, "text"))
    ).alias("messages")
    return (
        messages.groupBy(*keys)
        .agg(sorted_messages)
        .selectExpr(*keys, "messages.role AS roles", "messages.text AS texts")
    )


def _split_into_segments(
    messages: DataFrame, segment_turns: int, costs: RepairCosts
) -> DataFrame:
    """Split long conversations into segments, each with its entry and exit state on the minimum-cost repair path."""
    ordered = build_global_group(
        stage(messages.distinct()).rows, ["conv_id", *_MESSAGE_SORT_COLUMNS]
    )
    numbered = ordered.with_columns(place=running(F.sum, F.lit(1))).rows
    segments = stage(
        numbered.withColumn("run", F.expr(f"(place - 1) DIV {segment_turns}"))
    ).rows

    def compute_segment_costs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        steps = build_message_steps(costs)
        for batch in batches:
            segment_costs = []
            for roles in batch["roles"]:
                trellises = {
                    entry_state: Trellis(
                        entry_state, get_steps_for_roles(roles.as_py(), steps)
                    )
                    for entry_state in STATES
                }
                segment_costs.append(
                    [
                        trellises[entry_state].costs.get(exit_state)
                        for entry_state, exit_state in _STATE_PAIRS
                    ]
                )
            yield batch.drop_columns("roles").append_column(
                "costs", pa.array(segment_costs, pa.list_(pa.float64()))
            )

    def resolve_boundary_states(segment_costs: pa.Table) -> pa.Table:
        sorted_segments = segment_costs.sort_by("run")
        steps = (
            {
                pair: Move(cost)
                for pair, cost in zip(_STATE_PAIRS, pair_costs.as_py())
                if cost is not None
            }
            for pair_costs in sorted_segments["costs"]
        )
        trellis = Trellis(START, steps)
        trellis.advance(build_message_steps(costs)[END])
        boundary_states = trellis.path_to(END)[1:-2]
        states = {
            "segment": range(len(sorted_segments)),
            "entry": [START, *boundary_states],
            "exit": [*boundary_states, END],
        }
        return pa.table(
            {"conv_id": sorted_segments["conv_id"], "run": sorted_segments["run"]}
            | states
        )

    roles = _aggregate_messages(
        segments.withColumn("text", F.lit("")), "conv_id", "run"
    ).drop("texts")
    segment_costs = roles.mapInArrow(
        compute_segment_costs, "conv_id long, run long, costs array<double>"
    )
    states_schema = "conv_id long, run long, segment long, entry string, exit string"
    states = segment_costs.groupBy("conv_id").applyInArrow(
        resolve_boundary_states, states_schema
    )
    return lookup_join(
        _aggregate_messages(segments, "conv_id", "run"),
        stage(states).join_side(),
        ["conv_id", "run"],
    ).drop("run")


def _iter_segment_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[list[dict]]:
    for batch in batches:
        for start in range(0, len(batch), _SEGMENT_BATCH_SIZE):
            yield batch.slice(start, _SEGMENT_BATCH_SIZE).to_pylist()


def _render_segment(segment: dict, steps_by_role: dict, template: ChatTemplate) -> dict:
    """Build the output row for one segment. A turn is closed only when the next opens, since a merge may extend it."""
    steps = get_steps_for_roles(segment["roles"], steps_by_role) + [
        steps_by_role[END]
    ] * (segment["exit"] == END)
    path = Trellis(segment["entry"], steps).path_to(segment["exit"])
    moves = [step[pair] for step, pair in zip(steps, zip(path, path[1:]))]
    parts, spans, roles, length = [], [], [], 0
    for move, prev_state, role, text in zip(
        moves, path, path[1:], [*segment["texts"], ""]
    ):
        if move.merges:
            prefix = template.separator
        else:
            new_roles = [*move.inserted, role]
            openings = [
                "" if new_role == END else template.opening.format(role=new_role)
                for new_role in new_roles
            ]
            prefix = template.closing * (prev_state != START) + template.closing.join(
                openings
            )
            roles += [new_role for new_role in new_roles if new_role != END]
        parts += [prefix, text]
        length += len(prefix) + len(text)
        if role == ASSISTANT and text:
            spans.append({"start": length - len(text), "stop": length})
    return {
        "conv_id": segment["conv_id"],
        "segment": segment["segment"],
        "text": "".join(parts),
        "assistant_spans": spans,
        "roles": roles,
        "n_merged": sum(move.merges for move in moves),
        "n_relabelled": sum(move.relabels for move in moves),
        "n_inserted": sum(len(move.inserted) for move in moves),
        "cost": sum(move.cost for move in moves),
    }
