"""Format conversations as training text that can be read back exactly.

A turn is written as a header line, its text and an end line::

    ### user:
    text
    </turn>

Text that looks like a header or an end mark is escaped with a backslash.  Whether a turn needs
escaping is decided by a round trip: the rendered turn is parsed again, and as long as the parser
does not return exactly the turn that went in, its text is escaped.  Each rendered turn ends with
a mark that no text can contain, so a conversation is the concatenation of its turns, and a
conversation of any length is written and read as a stream of rows.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from tablehistory.llm.texts import column, slices

HEADER, END = "### ", "\n</turn>\n"
#: Strings that steer the parser, with the backslashes before them.
CONTROL = re.compile(r"(\\*)(### |</turn>)")
ESCAPED = re.compile(r"\\(\\*)(### |</turn>)")
TURN = re.compile(r"### ((?:\\.|[^\\:\n])*):\n(.*?)\n</turn>\n", re.DOTALL)


class Turn(NamedTuple):
    """A parsed turn, and where its text lies in the rendered string."""

    role: str
    text: str
    start: int
    end: int


class ChatSyntaxError(ValueError):
    """The rendered text does not follow the template."""


def parse(rendered: str) -> list[Turn]:
    """Read turns back.  The parser is deterministic: a turn ends at the first end mark after its header."""
    turns, at = [], 0
    while at < len(rendered):
        m = TURN.match(rendered, at)
        if not m or any(not x[1] for x in CONTROL.finditer(m[2])):
            raise ChatSyntaxError(f"no turn at character {at}")
        role = re.sub(r"\\(.)", lambda x: {"n": "\n"}.get(x[1], x[1]), m[1])
        turns.append(Turn(role, ESCAPED.sub(r"\1\2", m[2]), *m.span(2)))
        at = m.end()
    return turns


def render(role: str, text: str) -> str:
    """One turn as text that ``parse`` returns unchanged."""
    name = re.sub(r"[\\:]", r"\\\g<0>", role).replace("\n", "\\n")
    content = text
    while True:
        rendered = f"{HEADER}{name}:\n{content}{END}"
        try:
            if [x[:2] for x in parse(rendered)] == [(role, text)]:
                return rendered
        except ChatSyntaxError:
            pass
        escaped = CONTROL.sub(r"\\\1\2", text)
        if escaped == content:
            raise ChatSyntaxError("an escaped turn does not read back as it was")
        content = escaped


def formatted_turns(
    messages: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", learn_from: str = "assistant"
) -> DataFrame:
    """Rendered turns: conversation, turn, ``formatted``, and the text's range in it if the loss counts there.

    ``loss_start`` and ``loss_end`` are code points in ``formatted``, null for roles other than
    ``learn_from``.  A null role or text is empty.  Rows stay apart until they are read in order,
    so turns of a long conversation are formatted by many tasks.
    """
    keys = messages.select(column(conversation), column(turn)).schema.fields
    schema = T.StructType(
        [
            T.StructField("conversation", keys[0].dataType),
            T.StructField("turn", keys[1].dataType),
            T.StructField("formatted", T.StringType()),
            T.StructField("loss_start", T.IntegerType()),
            T.StructField("loss_end", T.IntegerType()),
        ]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            out, starts, ends = [], [], []
            for who, said in zip(batch.column(role).to_pylist(), batch.column(text).to_pylist()):
                out.append(render(who or "", said or ""))
                start, end = parse(out[-1])[0][2:] if who == learn_from else (None, None)
                starts.append(start)
                ends.append(end)
            columns = [batch.column(conversation), batch.column(turn), pa.array(out, pa.string()), pa.array(starts, pa.int32()), pa.array(ends, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return messages.select(*map(column, (conversation, turn, role, text))).mapInArrow(run, schema)


def in_order(turns: DataFrame) -> DataFrame:
    """Each conversation's turns one after another in one partition, sorted but never held together.

    Turns with equal numbers are ordered by what they say.
    """
    return turns.repartition("conversation").sortWithinPartitions("conversation", "turn", "formatted")


def read_back(turns: DataFrame) -> DataFrame:
    """Parse formatted conversations again and describe what comes out, one row per conversation.

    ``turns_sha256`` digests role, line feed, text, line feed of every turn; ``loss_chars`` and
    ``loss_sha256`` describe the unescaped text that the loss covers.  The digests run over a
    sorted stream, so a conversation may be longer than memory.
    """
    schema = T.StructType(
        [
            T.StructField("conversation", turns.schema["conversation"].dataType),
            T.StructField("n_turns", T.LongType()),
            T.StructField("turns_sha256", T.StringType()),
            T.StructField("loss_chars", T.LongType()),
            T.StructField("loss_sha256", T.StringType()),
            T.StructField("formatted_chars", T.LongType()),
        ]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state: list = []

        def finished() -> list:
            key, n, whole, n_loss, loss, n_chars = state
            return [key, n, whole.hexdigest(), n_loss, loss.hexdigest(), n_chars]

        for batch in batches:
            rows = []
            for key, rendered, start, end in zip(*(batch.column(c).to_pylist() for c in ("conversation", "formatted", "loss_start", "loss_end"))):
                if not state or state[0] != key:
                    rows += [finished()] if state else []
                    state = [key, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for turn in parse(rendered):
                    state[1] += 1
                    state[2].update(f"{turn.role}\n{turn.text}\n".encode())
                if start is not None:
                    learned = ESCAPED.sub(r"\1\2", rendered[start:end])
                    state[3] += len(learned)
                    state[4].update(learned.encode())
                state[5] += len(rendered)
            yield table(rows)
        yield table([finished()] if state else [])

    def table(rows: list) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        columns = list(zip(*rows)) or [[]] * 6
        return pa.RecordBatch.from_arrays([pa.array(columns[0], key_type), *map(pa.array, columns[1:], kinds)], schema.names)

    key_type = to_arrow_type(schema["conversation"].dataType)
    return in_order(turns).mapInArrow(run, schema)
