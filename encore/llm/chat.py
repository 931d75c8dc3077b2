"""Chat transcripts for training, rebuilt from an event log.

Chat services log what happens, not what a conversation looks like in the end: answers arrive in pieces,
messages are edited, answers are thrown away and generated anew.  The log has one row per event:

* ``conv_id``, ``turn``, ``message``: the conversation, the message's place in it, and an id that tells messages
  with the same place apart;
* ``seq``: the order of events;
* ``kind``: ``start`` opens a message in the name of ``role``, ``delta`` appends ``text``, ``edit`` replaces all text
  so far, and ``regenerate`` discards it;
* ``role``, ``text``: null counts as empty.  The last role that is given holds.

Events are dealt by conversation and message, sorted by sequence and folded one message at a time.  So a very long
conversation is spread over many tasks, and a task never holds more than one message.

A message is rendered as ``<|im_start|>role``, a new line, its text, ``<|im_end|>`` and a new line.  In texts
and roles every ``<``, backslashes, ``|`` gets one more backslash, which no control string has, so texts cannot end or open
a turn and are read back unchanged.  Messages of the role ``assistant`` carry the loss: ``loss_start`` and ``loss_end``
say where their text is in ``formatted``.  A null conversation is one of its own; an unknown kind is an error.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
MESSAGE = ("conv_id bigint, turn bigint, message bigint, formatted string, loss_start int, loss_end int")


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(role: str, text: str) -> tuple[str, int | None, int | None]:
    """A message in the template, and where the text that carries the loss starts and ends."""
    head = f"{START}{escape(role.replace(chr(92), chr(92) * 2).replace(chr(10), chr(92) + 'n'))}\n"
    body = escape(text)
    loss = (len(head), len(head) + len(body)) if role == "assistant" else (None, None)
    return f"{head}{body}{END}\n", *loss


def read_back(formatted: str) -> tuple[str, str]:
    """The role and the text of a rendered message."""
    head, _, body = formatted.removeprefix(START).removesuffix(f"{END}\n").partition("\n")
    role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(head))
    return role, unescape(body)


def _fold(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted events to one row for each message."""
    schema = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("message", pa.int64()), ("formatted", pa.string()),
                        ("loss_start", pa.int32()), ("loss_end", pa.int32())])
    current, role, parts, rows = None, "", [], []
    for batch in batches:
        for event in batch.to_pylist():
            key = event["conv_id"], event["turn"], event["message"]
            if key != current:
                if current is not None:
                    rows.append((*current, *render(role, "".join(parts))))
                current, role, parts = key, "", []
            if event["kind"] not in ("start", "delta", "edit", "regenerate"):
                raise ValueError(f"unknown event kind {event['kind']!r}")
            role = event["role"] if event["role"] is not None else role
            if event["kind"] in ("edit", "regenerate"):
                parts = []
            if event["kind"] != "regenerate":
                parts.append(event["text"] or "")
        if rows:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in rows], schema)
            rows = []
    if current is not None:
        row = (*current, *render(role, "".join(parts)))
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True))], schema)


def format_conversations(events: DataFrame) -> DataFrame:
    """One row for each final message: its keys, the ``formatted`` text and the span that carries the loss.

    A conversation's transcript is its messages' text in the order of ``turn`` (null first) and ``message``.
    """
    keys = ["conv_id", "turn", "message"]
    dealt = events.select(*[F.col(k).cast("bigint").alias(k) for k in keys], "seq", "kind", "role", "text").repartition(*keys)
    return dealt.sortWithinPartitions(*keys, "seq", "kind", "role", "text").mapInArrow(_fold, MESSAGE)
