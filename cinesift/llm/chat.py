"""Chat formatting with templates that are only called, never looked into.

A template turns a list of messages into one text. Rendering each successive prefix of a
conversation and comparing it with the one before shows which part of the text a turn added.
Rendering the turn once more with a probe instead of its text shows where inside that part
the text begins. A template that changes what it wrote for earlier turns is reported.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Message = dict[str, str]
Template = Callable[[list[Message]], str]
PROBE = "\ue000probe\uf8ff"  # private characters, which texts and templates do not use


def escape(text: str) -> str:
    """Break up control strings in a text; ``unescape`` gives the text back."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return text.replace("<\\|", "<|").replace("\\\\", "\\")


def marked_turns(messages: list[Message]) -> str:
    """The standard template: each turn between control strings that no escaped text holds."""
    return "".join(f"<|im_start|>{escape(m['role'])}\n{escape(m['text'])}<|im_end|>\n" for m in messages)


class Formatted(NamedTuple):
    """The whole text, and the place of each turn's own text in it, null where it can't be told."""

    text: str
    spans: list[tuple[int, int] | None]
    rewrites_history: bool


def format_conversation(messages: list[Message], template: Template) -> Formatted:
    """Render a conversation and locate every turn's text.

    The work grows with the square of the number of turns, since each prefix is rendered.
    """
    text, spans, rewrites = template([]) if not messages else "", [], False
    for end, message in enumerate(messages, start=1):
        before, text = text, template(messages[:end])
        if not text.startswith(before):
            # earlier turns now look different, so nothing known about them holds any more
            rewrites, spans = True, [None] * len(spans)
        probed = template([*messages[:end - 1], {**message, "text": PROBE}])
        start = probed.rfind(PROBE)
        tail = len(probed) - start - len(PROBE)
        found = start >= 0 and len(text) - tail >= start and text[:start] == probed[:start] and text.endswith(probed[len(probed) - tail:])
        spans.append((start, len(text) - tail) if found else None)
    return Formatted(text, spans, rewrites)


def format_conversations(turns: DataFrame, template: Template = marked_turns) -> DataFrame:
    """One row per ``conv_id``: the ``formatted`` text, ``turns`` and ``rewrites_history``.

    ``turns`` of the input has ``conv_id``, ``turn``, ``role`` and ``text``; null roles and texts
    count as empty. Rows are ordered by turn, null first, and equal turns by role and text;
    repeated rows are turns of their own. Each element of ``turns`` has the role and the ``start`` and
    ``end`` of the text in code points, null where the template hides it. Texts of
    assistants are what a model is trained on.
    """
    rows = turns.select("conv_id", F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("turn"))
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))

    def render(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for conv_id, messages in zip(batch["conv_id"], batch["turns"], strict=True):
                done = format_conversation([{"role": m["role"], "text": m["text"]} for m in messages], template)
                places = [{"role": m["role"], "start": s and s[0], "end": s and s[1]} for m, s in zip(messages, done.spans, strict=True)]
                found.append((conv_id, done.text, places, done.rewrites_history))
            table = pd.DataFrame(found, columns=["conv_id", "formatted", "turns", "rewrites_history"])
            yield table.astype({"conv_id": "Int64"})

    return whole.mapInPandas(render, "conv_id long, formatted string, turns array<struct<role string, start int, end int>>, "
                                     "rewrites_history boolean")


def summarize_formatted(formatted: DataFrame) -> DataFrame:
    """Counts and digests of conversations written by ``marked_turns``, read back from the formatted text.

    A turn's text stands at its span. Its role stands between the control string before that
    and the line end. Both are unescaped, and nothing else of the input is looked at.
    """
    def plain(text: str) -> str:
        return rf"replace(replace({text}, '<\\|', '<|'), '\\\\', '\\')"

    before = "IF(i = 0, 0, turns[i - 1].end)"
    header = f"substring_index(substr(formatted, {before} + 1, turns[i].start - {before} - 1), '<|im_start|>', -1)"
    text = "substr(formatted, turns[i].start + 1, turns[i].end - turns[i].start)"
    turns = f"transform(sequence(0, size(turns) - 1), i -> struct({plain(header)} AS role, {plain(text)} AS text))"
    said = "array_join(transform(read, t -> concat(t.role, '\\n', t.text, '\\n')), '')"
    loss = "array_join(transform(filter(read, t -> t.role = 'assistant'), t -> t.text), '')"
    return formatted.selectExpr("conv_id", "formatted", f"{turns} AS read").selectExpr(
        "conv_id", "formatted", "size(read) AS n", f"{said} AS said", f"{loss} AS loss").selectExpr(
        "conv_id", "CAST(n AS BIGINT) AS n_turns", "sha2(said, 256) AS turns_sha256", "CAST(length(loss) AS BIGINT) AS loss_chars",
        "sha2(loss, 256) AS loss_sha256", "CAST(length(formatted) AS BIGINT) AS formatted_chars")
