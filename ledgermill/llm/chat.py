"""Conversation formatting for training, with a loss mask and round-trip validation."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermill.llm.chat_template import Turn, parse, render, unescape
from ledgermill.llm.documents import sanitize_text
from ledgermill.llm.workers import map_rows, apply_scalar_udf
from ledgermill.operators.joins import lookup_join

_PARTS_SCHEMA = (
    "conv_id long, section long, part int, whole boolean, text string, "
    "loss_spans array<struct<start: long, end: long>>"
)
_SUMMARY_SCHEMA = (
    "struct<n_turns: long, turns_sha256: string, loss_chars: long, loss_sha256: string, "
    "formatted_chars: long>"
)


def format_chats(
    turns: DataFrame, part_turns: int = 4096, part_chars: int = 2**22
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` with the chat template.

    A conversation normally produces one row, with ``whole`` set: ``conv_id``, the rendered ``text``
    and ``loss_spans``, the code point ranges of the assistant's messages. One with more than
    ``part_turns`` turns or ``part_chars`` characters is split at turn boundaries, so that no task
    has to hold it in memory. Concatenating its parts in order of ``section`` (nulls last) and
    ``part`` reproduces the full rendering.

    Rows are ordered by ``turn`` (nulls last), with ties broken by role and text; duplicate rows are
    separate turns. A null role or text is treated as empty, and rows with a null ``conv_id`` form
    one conversation. Extra columns are ignored, and empty input produces empty output.
    """
    rows = turns.select(
        F.col("conv_id").cast("long"),
        # Wrap the id in a struct to make the join key null-safe.
        F.struct("conv_id").alias("key"),
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )
    long_conversations = rows.groupBy("key").count().where(F.col("count") > part_turns)
    is_long = F.isnotnull("count")
    section = F.when(is_long, F.floor(F.col("turn") / part_turns)).otherwise(0)
    ordered = (
        lookup_join(rows, long_conversations, "key", "left")
        .withColumns({"is_long": is_long, "section": section})
        .repartition("conv_id", "section")
        .sortWithinPartitions(
            "conv_id", "section", F.asc_nulls_last("turn"), "role", "text"
        )
        .select("conv_id", "section", "is_long", "role", "text")
    )
    render_parts = partial(_render_parts, part_turns=part_turns, part_chars=part_chars)
    return map_rows(ordered, render_parts, _PARTS_SCHEMA)


def summarise_formatted_chats(formatted: DataFrame) -> DataFrame:
    """Compute counts and checksums per ``conv_id`` to reconcile formatted output with its source.

    ``n_turns`` and ``turns_sha256`` (over every role and text, each followed by a newline) come
    from the parser. ``loss_chars`` and ``loss_sha256`` cover the unescaped text selected by the
    loss mask, and ``formatted_chars`` is the length of the rendered text.
    """
    # Unsplit conversations are summarised before the shuffle. Only parts of split conversations
    # are shuffled with their text, and they are hashed incrementally, one part at a time.
    part = F.struct("text", "loss_spans")
    summary = apply_scalar_udf(
        lambda single_part: _summarise([single_part]), part, _SUMMARY_SCHEMA
    )
    ordered = (
        formatted.withColumns(
            {"summary": summary, "unread": F.when(~F.col("whole"), part)}
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", F.asc_nulls_last("section"), "part")
        .select("conv_id", "summary", "unread")
    )
    summaries = map_rows(
        ordered, _merge_part_summaries, f"conv_id long, summary {_SUMMARY_SCHEMA}"
    )
    return summaries.select("conv_id", "summary.*")


def _render_parts(
    rows: Iterator[tuple], part_turns: int, part_chars: int
) -> Iterator[tuple]:
    for (conv_id, section, is_long), section_rows in groupby(
        rows, key=lambda row: row[:3]
    ):
        part, turns, num_chars = 0, [], 0
        for *_, role, text in section_rows:
            if turns and (
                len(turns) == part_turns or num_chars + len(text) > part_chars
            ):
                yield conv_id, section, part, False, *render(turns)
                part, turns, num_chars = part + 1, [], 0
            turns.append(Turn(role, text))
            num_chars += len(text)
        yield conv_id, section, part, part == 0 and not is_long, *render(turns)


def _merge_part_summaries(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, parts in groupby(rows, key=lambda row: row[0]):
        _, summary, first_part = next(parts)
        if first_part is not None:
            summary = _summarise(chain([first_part], (part for _, _, part in parts)))
        yield conv_id, summary


def _summarise(parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        turns = parse(part["text"])
        if turns is None:
            raise ValueError("A formatted conversation breaks the template's grammar.")
        turns_hash.update("".join(f"{role}\n{text}\n" for role, text in turns).encode())
        span_texts = (
            part["text"][span["start"] : span["end"]] for span in part["loss_spans"]
        )
        loss_text = "".join(map(unescape, span_texts))
        loss_hash.update(loss_text.encode())
        totals["n_turns"] += len(turns)
        totals["loss_chars"] += len(loss_text)
        totals["formatted_chars"] += len(part["text"])
    return {
        **totals,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
