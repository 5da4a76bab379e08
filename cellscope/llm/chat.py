"""Chat formatting by prefix-target expansion.

Every assistant turn becomes an example of its own: all turns before it are context, and only
its text is trained on. Turns after the last reply make a final example without a target,
so that the examples hold the whole conversation.

A turn is written ``### role: text</turn>`` and a line end. Inside roles and texts a backslash
stands before every control string and backslash, so any text can be read back."""

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EXAMPLE = ("conv_id long, example int, text string, loss_start long, loss_end long")
#: Examples leave a task in batches of about this many characters.
BATCH_CHARS = 8 << 20
_CONTROL = re.compile(r"\\|###|</turn>")
_ROLE_CONTROL = re.compile(r"[\\:]|###|</turn>")
_TURN = re.compile(r"### ((?:[^\\:]|\\.)*+): ((?:[^\\<]|\\.|<(?!/turn>))*+)</turn>\n", re.S)
_ESCAPED = re.compile(r"\\(.)", re.S)


def escape(text: str) -> str:
    return _CONTROL.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def examples_of(turns: list[tuple[str, str]]) -> Iterator[tuple[str, int, int]]:
    """Each example of a conversation of (role, text) turns: its text, and where the part to
    train on begins and ends."""
    parts, length, open_turns = [], 0, False
    for role, text in turns:
        head, body = "### " + _ROLE_CONTROL.sub(r"\\\g<0>", role) + ": ", escape(text)
        parts += head, body, "</turn>\n"
        start = length + len(head)
        length = start + len(body) + 8
        open_turns = role != "assistant"
        if not open_turns:
            parts = ["".join(parts)]
            yield parts[0], start, start + len(body)
    if open_turns:
        yield "".join(parts), length, length


def turns_of(text: str) -> list[tuple[str, str]]:
    """The (role, text) turns of an example's text."""
    return [(unescape(role), unescape(body)) for role, body in _TURN.findall(text)]


def conversation_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, turns``: the roles and texts of each conversation, in order."""
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return conversations.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(row)).alias("turns"))


def _formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def batch_of(rows):
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.string(), pa.int64(), pa.int64()))],
                                          ["conv_id", "example", "text", "loss_start", "loss_end"])
    rows, size = [], 0
    for batch in batches:
        for conv, turns in zip(batch.column("conv_id"), batch.column("turns")):
            for i, (text, start, end) in enumerate(examples_of([(x["role"], x["text"]) for x in turns.as_py()])):
                rows.append((conv.as_py(), i, text, start, end))
                size += len(text)
                if size >= BATCH_CHARS:
                    yield batch_of(rows)
                    rows, size = [], 0
    if rows:
        yield batch_of(rows)


def examples(conversations: DataFrame) -> DataFrame:
    """``conv_id, example, text, loss_start, loss_end``, one row per assistant turn and one for the
    turns after the last.

    Rows are ordered by ``turn`` (null first), rows with the same turn by role and text, and
    repeated rows stay. A null role or text is empty; only the role ``assistant`` is trained on;
    rows with a null ``conv_id`` form one conversation. An example is one text, so each has to
    fit into a task's memory. Other columns are ignored; an empty table gives no rows."""
    return conversation_turns(conversations).mapInArrow(_formatted, EXAMPLE)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            turns = turns_of(row["text"])
            digest = hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in turns).encode()).hexdigest()
            out.append((row["conv_id"], row["example"], len(turns), digest, unescape(row["text"][row["loss_start"]:row["loss_end"]]), len(row["text"])))
        if out:
            types = (pa.int64(), pa.int32(), pa.int64(), pa.string(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out), types)],
                                             ["conv_id", "example", "n_turns", "turns_sha256", "loss", "chars"])


def round_trip(formatted: DataFrame) -> DataFrame:
    """``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars`` as read back from
    the examples: all turns from a conversation's last example, the text under the loss mask
    from every example in turn, and the characters of all its examples."""
    read = formatted.mapInArrow(_read, "conv_id long, example int, n_turns long, turns_sha256 string, loss string, chars long")
    loss = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", "loss"))), lambda x: x["loss"]), "")
    return (read.groupBy("conv_id").agg(F.max_by(F.struct("n_turns", "turns_sha256"), "example").alias("all"), loss.alias("loss"),
                                        F.sum("chars").alias("formatted_chars"))
            .select("conv_id", "all.n_turns", "all.turns_sha256", F.char_length("loss").cast("long").alias("loss_chars"),
                    F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars"))
