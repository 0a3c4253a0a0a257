"""Conversations as training text that can be read back without loss.

A turn reads '### role', a line break, the text, a line break, '</turn>' and a
line break. Rendered text is parsed again at once; if the parser recovers
anything but the source turn, the text's control strings get one more backslash,
until source and reading agree.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

HEADER, END = "### ", "</turn>"
# A control string with the backslashes before it; without any it is in force.
CONTROL = re.compile(rf"(\\*)({re.escape(HEADER)}|{re.escape(END)})")


def escape(text: str) -> str:
    return CONTROL.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    return CONTROL.sub(lambda m: m[0][1:] if m[1] else m[0], text)


def write_role(role: str) -> str:
    return role.replace("\\", r"\\").replace("\n", r"\n")


def read_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role)


def parse(text: str) -> list[tuple[str, str, int, int]] | None:
    """(role, text, start, end) of every turn, with the place of its raw text; None if 'text' is no sequence of turns."""
    turns, at = [], 0
    while at < len(text):
        line = text.find("\n", at)
        if not text.startswith(HEADER, at) or line < 0:
            return None
        start = line + 1
        # The search starts at the break before the text, since an empty text shares it with the end.
        control = next((m for m in CONTROL.finditer(text, start) if not m[1]), None)
        if control is None or control[2] != END or not text.startswith("\n", control.end()) or control.start() <= start:
            return None
        end = control.start() - 1
        if text[end] != "\n":
            return None
        turns.append((read_role(text[at + len(HEADER) : line]), unescape(text[start:end]), start, end))
        at = control.end() + 1
    return turns


def render(role: str, text: str) -> tuple[str, int, int]:
    """One turn as text, and where its raw text starts and ends in it."""
    head = f"{HEADER}{write_role(role)}\n"
    raw = text
    while True:
        out = f"{head}{raw}\n{END}\n"
        turns = parse(out)
        if turns and len(turns) == 1 and turns[0][:2] == (role, text):
            return out, len(head), len(head) + len(raw)
        raw = escape(raw)


def format_turns(conversations: DataFrame) -> DataFrame:
    """Append 'formatted', 'loss_start' and 'loss_end' to the rows (conv_id, turn, role, text).

    A conversation's training text is its turns' 'formatted' in order. The loss
    mask covers the characters from loss_start to loss_end of assistant turns
    and is null elsewhere. Null texts and roles count as empty. Input columns of
    these names are replaced.
    """
    source = conversations.drop("formatted", "loss_start", "loss_end")
    schema = T.StructType([*source.schema.fields, *T.StructType.fromDDL("formatted string, loss_start int, loss_end int")])

    def work(batches):
        for batch in batches:
            out = []
            for role, text in zip(batch.column("role").to_pylist(), batch.column("text").to_pylist()):
                formatted, start, end = render(role or "", text or "")
                out.append((formatted, start, end) if role == "assistant" else (formatted, None, None))
            formatted, start, end = zip(*out) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(formatted, pa.string()), pa.array(start, pa.int32()), pa.array(end, pa.int32())], names=schema.names)

    return source.mapInArrow(work, schema)


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of each conversation, read from the output of format_turns alone.

    Returns conv_id, n_turns, turns_sha256 (role, line break, text, line break
    for every turn), loss_chars and loss_sha256 (all text under the loss mask)
    and formatted_chars. Turns stand in order of turn, nulls first, then role
    and text. Sorted turns stream through a task one by one, so a conversation
    of any length takes no more memory than its longest turn.
    """
    order = ["conv_id", "turn", "role", "text"]
    rows = formatted.repartition("conv_id").sortWithinPartitions(*order).select("conv_id", "formatted", "loss_start", "loss_end")
    schema = T.StructType([rows.schema["conv_id"], *T.StructType.fromDDL("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")])

    def work(batches):
        now, state = None, None

        def closed():
            n, turns, chars, loss, size = state
            return now, n, turns.hexdigest(), chars, loss.hexdigest(), size

        for batch in batches:
            done = []
            for conv, text, start, end in zip(*(c.to_pylist() for c in batch.columns)):
                if state is None or conv != now:
                    if state:
                        done.append(closed())
                    now, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, said, _, _ in parse(text):
                    state[0] += 1
                    state[1].update(f"{role}\n{said}\n".encode())
                if start is not None:
                    learned = unescape(text[start:end])
                    state[2] += len(learned)
                    state[3].update(learned.encode())
                state[4] += len(text)
            if done:
                yield table(done)
        if state:
            yield table([closed()])

    def table(done):
        types = [rows_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*done), types)], names=schema.names)

    from pyspark.sql.pandas.types import to_arrow_type

    rows_type = to_arrow_type(schema["conv_id"].dataType)
    return rows.mapInArrow(work, schema)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and read their turns and learned text back from the result."""
    return read_back(format_turns(conversations.select("conv_id", "turn", "role", "text")))
