"""Format conversations for training, with a loss flag for each piece of text.

A template names the strings around a turn, the roles whose texts are learnt,
and which role may follow which. A finite-state machine over the roles walks
through each conversation: it emits three segments for each turn (opening, text,
closing) and notes whether the turn was allowed where it stands. Strings of the
template inside roles and texts are escaped, so the output can be read back
without loss.

Turns are ordered by ``turn`` (NULL first), then role and text. NULL roles and
texts count as empty. Rows with a NULL ``conv_id`` form one conversation.
Repeated rows are turns of their own. Turns that break the order are kept and
flagged. An empty table gives no segments.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """What stands around a turn, who is learnt, and who may follow whom."""

    opening: str = "### "
    after_role: str = ": "
    closing: str = " </turn>\n"
    learnt: frozenset[str] = frozenset({"assistant"})
    # From the role of the last turn ("" at the start) to the roles that may follow.
    follows: Mapping[str, frozenset[str]] = field(
        default_factory=lambda: {
            "": frozenset({"system", "user"}),
            "system": frozenset({"user"}),
            "user": frozenset({"assistant"}),
            "assistant": frozenset({"user"}),
        }
    )

    @property
    def control(self) -> dict[str, str]:
        """What each control string is written as inside a text; the backslash comes first."""
        return {"\\": "\\\\", self.opening.strip(): "\\o", self.closing.strip(): "\\c", self.after_role.strip(): "\\r"}

    def escape(self, text: str) -> str:
        for plain, written in self.control.items():
            text = text.replace(plain, written)
        return text

    def unescape(self, text: str) -> str:
        plain = {written: plain for plain, written in self.control.items()}
        return re.sub(r"\\[\\ocr]", lambda m: plain[m[0]], text)

    def turns(self, formatted: str) -> list[tuple[str, str]]:
        """Role and text of each turn of a formatted text."""
        parts = [re.escape(p) for p in (self.opening, self.after_role, self.closing)]
        found = re.findall(f"{parts[0]}(.*?){parts[1]}(.*?){parts[2]}", formatted, re.DOTALL)
        return [(self.unescape(role), self.unescape(text)) for role, text in found]


SEGMENTS = "conv_id long, place long, allowed boolean, segments array<struct<text:string,loss:boolean>>"


def formatted_turns(conversations: DataFrame, template: Template = Template()) -> DataFrame:
    """One row for each turn: its place, whether it was allowed there, and its segments.

    Turns stream through the task in order, so a conversation may be longer than memory.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, place = object(), "", 0
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if row["conv_id"] != current:
                    current, state, place = row["conv_id"], "", 0
                role = row["role"]
                segments = [
                    {"text": template.opening + template.escape(role) + template.after_role, "loss": False},
                    {"text": template.escape(row["text"]), "loss": role in template.learnt},
                    {"text": template.closing, "loss": False},
                ]
                out.append({"conv_id": current, "place": place, "allowed": role in template.follows.get(state, ()), "segments": segments})
                state, place = role, place + 1
            yield pa.RecordBatch.from_pylist(out, schema=schema)

    piece = pa.struct([("text", pa.string()), ("loss", pa.bool_())])
    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("allowed", pa.bool_()), ("segments", pa.list_(piece))])
    empty = F.lit("")
    rows = conversations.select(
        F.col("conv_id").cast("long"), "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text")
    )
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(run, SEGMENTS)


DIGESTS = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, in_order boolean"
)


def conversation_digests(formatted: DataFrame, template: Template = Template()) -> DataFrame:
    """Read formatted turns back: one row for each conversation with digests of its turns and of what is learnt."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, row = object(), None
        for batch in batches:
            done = []
            for turn in batch.to_pylist():
                if turn["conv_id"] != current:
                    done += [finished(row)] if row else []
                    current = turn["conv_id"]
                    row = {"conv_id": current, "turns_sha256": hashlib.sha256(), "loss_sha256": hashlib.sha256(), "in_order": True}
                    row |= {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
                whole = "".join(s["text"] for s in turn["segments"])
                for role, text in template.turns(whole):
                    row["n_turns"] += 1
                    row["turns_sha256"].update(f"{role}\n{text}\n".encode())
                for segment in turn["segments"]:
                    if segment["loss"]:
                        learnt = template.unescape(segment["text"])
                        row["loss_chars"] += len(learnt)
                        row["loss_sha256"].update(learnt.encode())
                row["formatted_chars"] += len(whole)
                row["in_order"] &= turn["allowed"]
            yield pa.RecordBatch.from_pylist(done, schema=schema)
        if row:
            yield pa.RecordBatch.from_pylist([finished(row)], schema=schema)

    def finished(row: dict) -> dict:
        return row | {k: row[k].hexdigest() for k in ("turns_sha256", "loss_sha256")}

    kinds = {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in DIGESTS.split(", "))])
    return formatted.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(run, DIGESTS)
