"""Chat formatting: records of several layouts become turns, and turns become one marked-up text.

Training sets spell conversations differently: a prompt and its completion, an instruction with
an input, a list of messages. A record's layout is recognised by its fingerprint, a hash
of the nested field paths that it fills. Each known fingerprint selects a declarative
mapping to turns of a role and a text. Everything runs as built-in column functions.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

TURNS = "array<struct<role string, text string>>"


class Layout(NamedTuple):
    """The field paths that records of this layout fill, and what they mean.

    ``turns`` pairs a role with the paths whose texts, joined by blank lines, it says. A
    layout with a list of messages names instead the list and its fields for role and text.
    """

    name: str
    turns: tuple[tuple[str, tuple[str, ...]], ...] = ()
    messages: tuple[str, str, str] | None = None

    def paths(self) -> list[str]:
        if self.messages:
            name, role, text = self.messages
            return sorted([f"{name}[].{role}", f"{name}[].{text}"])
        return sorted(path for _, fields in self.turns for path in fields)


LAYOUTS = (
    Layout("messages", messages=("messages", "role", "content")),
    Layout("conversations", messages=("conversations", "from", "value")),
    Layout("instruction", (("user", ("instruction",)), ("assistant", ("output",)))),
    Layout("instruction with input", (("user", ("instruction", "input")), ("assistant", ("output",)))),
    Layout("prompt and completion", (("user", ("prompt",)), ("assistant", ("completion",)))),
    Layout("prompt and response", (("user", ("prompt",)), ("assistant", ("response",)))),
    Layout("system, prompt and response", (("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",)))),
    Layout("question and answer", (("user", ("question",)), ("assistant", ("answer",)))),
)

#: What some layouts call the roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


class Template(NamedTuple):
    """Marks around a turn: ``start role middle text end``. ``controls`` are further strings that models read as marks."""

    start: str = "<|im_start|>"
    middle: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    controls: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|endoftext|>")
    trained: str = "assistant"

    def _rests(self) -> str:
        marks = (self.start, self.middle, self.end, *self.controls)
        return "|".join(re.escape(mark[1:]) for mark in marks)

    def escape(self, text: Column) -> Column:
        """Put a backslash behind the first character of every control string; one more where some are already."""
        return F.regexp_replace(text, rf"([<\[])(\\*)(?={self._rests()})", r"$1\\$2")

    def unescape(self, text: Column) -> Column:
        """The text that :meth:`escape` was given."""
        return F.regexp_replace(text, rf"([<\[])\\(\\*)(?={self._rests()})", "$1$2")


def fingerprint(paths: list[str | Column]) -> Column:
    """A hash of field paths in alphabetical order; null paths are left out."""
    return F.xxhash64(F.concat_ws("\n", *[F.lit(p) if isinstance(p, str) else p for p in paths]))


def _available(schema: StructType, layouts: tuple[Layout, ...]) -> dict[str, str]:
    """The field paths of any layout that the table has, with the column that holds each."""
    found = {}
    for field in schema:
        if isinstance(field.dataType, ArrayType) and isinstance(field.dataType.elementType, StructType):
            found |= {f"{field.name}[].{inner}": field.name for inner in field.dataType.elementType.names}
        else:
            found[field.name] = field.name
    known = {path for layout in layouts for path in layout.paths()}
    return {path: found[path] for path in sorted(known & found.keys())}


def to_turns(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS, roles: dict[str, str] = ROLES) -> DataFrame:
    """Add ``layout`` and ``turns`` (role, text) to records of any known layout, even within one table.

    A record fills the columns that are not null in it, as when JSON lines of several layouts are
    read together; columns of no known layout don't matter. Null roles and texts inside
    messages are empty. A record of an unknown layout keeps its row with null for both.
    """
    available = _available(records.schema, layouts)
    filled = [F.when(F.col(f"`{column}`").isNotNull(), F.lit(path)) for path, column in available.items()]
    printed = fingerprint(filled)
    name, turns = F.lit(None).cast("string"), F.lit(None).cast(TURNS)
    canonical = F.create_map(*[F.lit(x) for pair in roles.items() for x in pair])
    for layout in layouts:
        if not set(layout.paths()) <= available.keys():
            continue
        if layout.messages:
            field, role, text = layout.messages
            messages = F.arrays_zip(F.col(f"`{field}`.`{role}`").alias("role"), F.col(f"`{field}`.`{text}`").alias("text"))
            mapped = F.transform(messages, lambda m: F.struct(
                F.coalesce(F.try_element_at(canonical, m["role"]), m["role"], F.lit("")).alias("role"),
                F.coalesce(m["text"], F.lit("")).alias("text")))
        else:
            mapped = F.array(*[F.struct(F.lit(role).alias("role"), F.concat_ws("\n\n", *[F.col(f"`{p}`") for p in paths]).alias("text"))
                               for role, paths in layout.turns])
        same = printed == fingerprint(layout.paths())
        name, turns = F.when(same, layout.name).otherwise(name), F.when(same, mapped.cast(TURNS)).otherwise(turns)
    return records.withColumns({"layout": name, "turns": turns})


def format_turns(turns: Column, template: Template = Template()) -> tuple[Column, Column]:
    """The marked-up text of turns, and its loss mask as consecutive runs of ``chars`` with or without ``loss``.

    Every turn has three runs: the marks with its role, its text, and its end. Only texts of the trained role
    carry loss.
    """
    def text(turn: Column) -> Column:
        return F.concat(F.lit(template.start), template.escape(turn["role"]), F.lit(template.middle),
                        template.escape(turn["text"]), F.lit(template.end))

    def run(chars: Column, loss: Column) -> Column:
        return F.struct(chars.cast("long").alias("chars"), loss.alias("loss"))

    def runs(turn: Column) -> Column:
        head = F.length(template.escape(turn["role"])) + len(template.start) + len(template.middle)
        return F.array(run(head, F.lit(False)), run(F.length(template.escape(turn["text"])), turn["role"] == template.trained),
                       run(F.lit(len(template.end)), F.lit(False)))

    return F.array_join(F.transform(turns, text), ""), F.flatten(F.transform(turns, runs))


def read_turns(formatted: Column, template: Template = Template()) -> Column:
    """The turns of a marked-up text, as they were before :func:`format_turns`."""
    def turn(part: Column) -> Column:
        inner = F.split(part, re.escape(template.middle))
        return F.struct(template.unescape(inner[0]).alias("role"),
                        template.unescape(F.regexp_replace(inner[1], re.escape(template.end) + "$", "")).alias("text"))

    parts = F.split(formatted, re.escape(template.start))
    return F.transform(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))), turn)


def messages_by_turn(rows: DataFrame) -> DataFrame:
    """Gather rows of one turn each (conv_id, turn, role, text) to one record of ``messages`` per conversation.

    Messages follow the turn's number, null first; rows with the same number follow role and text,
    and repeated rows stay. Rows without ``conv_id`` form one conversation.
    """
    ordered = F.sort_array(F.collect_list(F.struct("turn", "role", F.col("text").alias("content"))))
    return rows.groupBy("conv_id").agg(ordered.alias("messages"))


def format_conversations(rows: DataFrame, template: Template = Template()) -> DataFrame:
    """``conv_id, formatted, mask`` of all conversations given as rows of one turn each."""
    turns = to_turns(messages_by_turn(rows))
    formatted, mask = format_turns(F.col("turns"), template)
    return turns.select("conv_id", "layout", formatted.alias("formatted"), mask.alias("mask"))


def format_digests(formatted: DataFrame, template: Template = Template()) -> DataFrame:
    """Digests of what formatted conversations say, read back from the text and its mask.

    ``turns_sha256`` covers role, line feed, text, line feed of every turn; ``loss_chars`` and ``loss_sha256`` cover the
    texts under the mask, without escapes and with nothing between.
    """
    read = formatted.withColumn("_turns", read_turns(F.col("formatted"), template))
    # The text of turn i is the mask's run 3 * i + 1.
    masked = F.filter(F.transform("_turns", lambda turn, i: F.when(
        F.element_at("mask", (3 * i + 2).cast("int"))["loss"], turn["text"])), lambda text: text.isNotNull())
    said = F.array_join(F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.withColumn("_loss", F.array_join(masked, "")).select(
        "conv_id", F.size("_turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("_loss").cast("long").alias("loss_chars"), F.sha2("_loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
