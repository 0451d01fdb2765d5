"""Format preference pairs as a shared prompt and two completions with loss masks."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalpost.llm.arrays import slice_by_size, flatten_lists, sizes_to_offsets
from goalpost.llm.corpus import normalized_text
from goalpost.llm.tokenizing import ENCODING_SLICE_BYTES, Tokenizer
from goalpost.operators.series import (
    OrderedSeries,
    max_preceding,
    series_total,
    sum_preceding,
)

PART_BYTES = 4 * 1024 * 1024

_CHOSEN, _REJECTED, _BOTH = 1, 2, 3
_TURN_OVERHEAD_BYTES = 64
_PASSTHROUGH_COLUMNS = ("conv_id", "part", "status", "n_prompt_turns")
_FORMATTED_SCHEMA = """
    conv_id long, part long, status string, n_prompt_turns long,
    prompt string, prompt_ids array<int>,
    chosen string, chosen_ids array<int>, chosen_mask array<boolean>,
    rejected string, rejected_ids array<int>, rejected_mask array<boolean>
"""

Segment = tuple[str, bool]


@dataclass(frozen=True)
class ChatTemplate:
    """The turn format, ChatML by default. Only ``trained_role`` turns contribute to the loss."""

    opener: str = "<|im_start|>"
    closer: str = "<|im_end|>"
    trained_role: str = "assistant"

    def render(self, turns: Iterable[dict]) -> Iterator[Segment]:
        """Yield each turn's header, body and separator, each paired with its loss mask flag."""
        for turn in turns:
            yield f"{self.opener}{self._defused(turn['role'])}\n", False
            yield f"{self._defused(turn['text'])}{self.closer}", turn[
                "role"
            ] == self.trained_role
            yield "\n", False

    def _defused(self, text: str) -> str:
        """Escape turn delimiters in a text to prevent it from injecting a turn."""
        for delimiter in (self.opener, self.closer):
            text = text.replace(delimiter, f"{delimiter[0]} {delimiter[1:]}")
        return text


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    tokenizer: Tokenizer,
    template: ChatTemplate = ChatTemplate(),
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Pair two tables of turns (``conv_id``, ``turn``, ``role``, ``text``) by conversation.

    ``prompt`` is the longest common prefix of turns, matched on turn number, role and text.
    ``chosen`` and ``rejected`` are the remaining turns on each side. All three have token ids, and
    each completion has a loss mask covering the body and end delimiter of ``trained_role`` turns.
    ``status`` is 'ok' if both completions have such a turn, 'identical' if the sides never
    diverge, and 'no_reply' otherwise, for example when one side is missing.

    Each pair is one row with ``part`` 0. A pair larger than ``part_bytes`` is split at turn
    boundaries into multiple rows; concatenate their columns in ``part`` order to reassemble it.

    Input rows are deduplicated. Ties on turn number are broken by role and text, and null numbers
    sort first. A null role becomes 'unknown', and turns without ``conv_id`` form one conversation.
    """
    all_turns = _normalize_turns(chosen, _CHOSEN).union(
        _normalize_turns(rejected, _REJECTED)
    )
    series = OrderedSeries(all_turns, ["conv_id"], ["turn", "role", "text"])
    messages = all_turns.groupBy("conv_id", "turn", "role", "text").agg(
        F.bit_or("side").alias("side")
    )

    differs = F.col("side") != _BOTH
    side = F.col("side")
    size = F.octet_length("text") + F.octet_length("role") + _TURN_OVERHEAD_BYTES
    annotated = series.scan(
        messages, parted=max_preceding(differs), offset=sum_preceding(size)
    )
    annotated = annotated.withColumn("in_prompt", ~F.greatest(differs, "parted"))
    is_reply = ~F.col("in_prompt") & (F.col("role") == template.trained_role)
    count_conditions = {
        "n_prompt_turns": F.col("in_prompt"),
        "n_different": differs,
        "n_chosen": is_reply & (side != _REJECTED),
        "n_rejected": is_reply & (side != _CHOSEN),
    }
    with_counts = series.scan(
        annotated,
        **{
            name: series_total(flag.cast("long"))
            for name, flag in count_conditions.items()
        },
    )
    status = (
        F.when(F.col("n_different") == 0, "identical")
        .when(F.least("n_chosen", "n_rejected") == 0, "no_reply")
        .otherwise("ok")
    )
    turns = F.sort_array(
        F.collect_list(F.struct("offset", "role", "text", "side", "in_prompt"))
    )
    parts = (
        with_counts.withColumns(
            {"part": F.expr(f"offset DIV {part_bytes}"), "status": status}
        )
        .groupBy(*_PASSTHROUGH_COLUMNS)
        .agg(turns.alias("turns"), F.sum(size).alias("size"))
    )

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_by_size(batch["size"].to_numpy(), ENCODING_SLICE_BYTES):
                yield _render_batch(batch[rows], template, tokenizer)

    return parts.mapInArrow(render, _FORMATTED_SCHEMA)


def _normalize_turns(turns: DataFrame, side: int) -> DataFrame:
    return turns.select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        F.coalesce(
            F.make_valid_utf8(F.col("role").cast("string")), F.lit("unknown")
        ).alias("role"),
        normalized_text(),
        F.lit(side).alias("side"),
    )


def _render_batch(
    batch: pa.RecordBatch, template: ChatTemplate, tokenizer: Tokenizer
) -> pa.RecordBatch:
    conversations = batch["turns"].to_pylist()
    columns = {name: batch[name] for name in _PASSTHROUGH_COLUMNS}
    for name, predicate in {
        "prompt": lambda turn: turn["in_prompt"],
        "chosen": lambda turn: not turn["in_prompt"] and turn["side"] & _CHOSEN,
        "rejected": lambda turn: not turn["in_prompt"] and turn["side"] & _REJECTED,
    }.items():
        segments = [
            list(template.render(filter(predicate, turns))) for turns in conversations
        ]
        columns[name] = ["".join(text for text, _ in row) for row in segments]
        columns[f"{name}_ids"], columns[f"{name}_mask"] = _encode_with_loss_mask(
            segments, tokenizer
        )
    del columns["prompt_mask"]
    return pa.record_batch(columns)


def _encode_with_loss_mask(
    rows: list[list[Segment]], tokenizer: Tokenizer
) -> tuple[pa.Array, pa.Array]:
    """Return each row's token ids and loss mask.

    Segments are encoded separately, so no token crosses a mask boundary.
    """
    segments = list(chain.from_iterable(rows))
    ids, segment_offsets = flatten_lists(
        tokenizer.encode(pa.array([text for text, _ in segments], pa.string()))
    )
    mask = np.repeat(
        np.array([in_loss for _, in_loss in segments], bool), np.diff(segment_offsets)
    )
    offsets = segment_offsets[sizes_to_offsets([len(row) for row in rows])]
    return pa.ListArray.from_arrays(offsets, ids), pa.ListArray.from_arrays(
        offsets, mask
    )
