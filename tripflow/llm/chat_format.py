"""Conversations as training text, assembled column by column.

All turns of a batch are copied at once: numpy works out where each header and text begins in the
output and gathers their bytes into one preallocated Arrow buffer. Control strings inside texts are
escaped, so that only the template can open or close a turn, and reading the output gives every
text back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


from tripflow.llm.shingles import text_bytes

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
CONTROL = (OPEN, CLOSE, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
SPLIT = 16 << 20  # bytes from which a conversation is written in parts

_TAILS = "|".join(sorted((re.escape(c[1:]) for c in CONTROL), reverse=True))
_ESCAPE = rf"([<\[])(\\*)({_TAILS})"  # a control string, perhaps escaped already
_UNESCAPE = re.compile(rf"([<\[])\\(\\*)({_TAILS})")


def escape(texts: pa.Array) -> pa.Array:
    """One more backslash after the first character of each control string."""
    return pc.replace_substring_regex(texts, _ESCAPE, r"\1\\\2\3")


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"\1\2\3", text)


def escape_roles(roles: pa.Array) -> pa.Array:
    """Roles stand on one line: line breaks become backslash n."""
    return escape(pc.replace_substring(pc.replace_substring(roles, "\\", "\\\\"), "\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\([\\n])", lambda m: "\n" if m[1] == "n" else "\\", unescape(role))


def assemble(roles: pa.Array, texts: pa.Array) -> tuple[pa.Buffer, np.ndarray, np.ndarray, np.ndarray]:
    """The formatted turns in one buffer, their offsets, and where in it each text begins and ends."""
    (role_data, role_at), (text_data, text_at) = text_bytes(roles), text_bytes(texts)
    fixed = [np.frombuffer(s.encode(), np.uint8) for s in (OPEN, "\n", CLOSE + "\n")]
    source = np.concatenate([*fixed, role_data, text_data])
    bases = np.cumsum([0, *map(len, fixed), len(role_data)])
    count = len(roles)
    starts, sizes = np.empty((count, 5), np.int64), np.empty((count, 5), np.int64)
    for column, part in ((0, 0), (2, 1), (4, 2)):
        starts[:, column], sizes[:, column] = bases[part], len(fixed[part])
    starts[:, 1], sizes[:, 1] = bases[3] + role_at[:-1], np.diff(role_at)
    starts[:, 3], sizes[:, 3] = bases[4] + text_at[:-1], np.diff(text_at)
    ends = np.cumsum(sizes.ravel())
    begins = ends - sizes.ravel()
    buffer = pa.allocate_buffer(int(ends[-1]) if count else 0)
    out = np.frombuffer(buffer, np.uint8)
    np.take(source, np.repeat(starts.ravel() - begins, sizes.ravel()) + np.arange(len(out)), out=out, mode="clip")
    return buffer, np.concatenate([[0], ends[4::5]]), begins[3::5], ends[3::5]


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, bool]]:
    """Runs of turns that hold whole conversations, but for those that are larger than SPLIT."""
    held: pa.Table | None = None
    for batch in batches:
        for at in range(0, max(len(batch), 1), 1000):
            rows = pa.Table.from_batches([batch.slice(at, 1000)])
            rows = rows if held is None else pa.concat_tables([held, rows]).combine_chunks()
            last = len(rows) - 1
            ids = rows["conv_id"].to_pylist()
            while last > 0 and ids[last - 1] == ids[-1]:
                last -= 1
            if last > 0:
                yield rows.slice(0, last), True
            held = rows.slice(max(last, 0))
            if held.nbytes > SPLIT:
                yield held, False
                held = held.slice(0, 0)
    if held is not None and len(held):
        yield held, True


def _formatted(learn: str):
    def format_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_id, part = None, 0
        for rows, ends in _pieces(batches):
            ids = rows["conv_id"].to_pylist()
            roles, texts = (pc.fill_null(rows[c].combine_chunks(), "") for c in ("role", "text"))
            learned = pc.equal(roles, learn).to_numpy(zero_copy_only=False)
            buffer, offsets, begins, stops = assemble(escape_roles(roles), escape(texts))
            firsts = [i for i in range(len(ids)) if not i or ids[i] != ids[i - 1]] + [len(ids)]
            bounds = offsets[firsts]
            characters = np.concatenate([[0], np.cumsum((np.frombuffer(buffer, np.uint8) & 0xC0) != 0x80, dtype=np.int64)])
            of = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
            loss = [[] for _ in firsts[:-1]]
            for i in np.flatnonzero(learned).tolist():
                loss[of[i]].append({"start": int(characters[begins[i]] - characters[bounds[of[i]]]), "length": int(characters[stops[i]] - characters[begins[i]])})
            keys = [ids[i] for i in firsts[:-1]]
            parts = [0] * len(keys)
            if part and keys[0] == open_id:
                parts[0] = part
            open_id, part = (None, 0) if ends else (keys[-1], parts[-1] + 1)
            formatted = pa.StringArray.from_buffers(len(keys), pa.py_buffer(bounds.astype(np.int32)), buffer)
            spans = pa.array(loss, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())])))
            yield pa.RecordBatch.from_arrays([pa.array(keys, rows["conv_id"].type), pa.array(parts, pa.int32()), formatted, spans], ["conv_id", "part", "text", "loss"])

    return format_turns


def format_conversations(turns: DataFrame, learn: str = "assistant") -> DataFrame:
    """Format ``turns`` (conv_id, turn, role, text) as one text for each conversation.

    Returns conv_id, part, text and loss: the spans (start and length in characters of ``text``)
    that a model should learn to write, which are the escaped texts of the role ``learn``. Turns go
    by ``turn``; equal ones by role and text. Null texts and roles are empty, and null ids make one
    conversation. A conversation beyond SPLIT bytes comes in several parts, in order; the rows of a
    conversation are always neighbours in one partition.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    return (
        turns.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
        .mapInArrow(_formatted(learn), f"conv_id {kind}, part int, text string, loss array<struct<start: long, length: long>>")
    )


def read_turns(text: str) -> Iterator[tuple[str, str]]:
    """The roles and texts of a formatted conversation."""
    for turn in text.split(OPEN)[1:]:
        role, _, said = turn.removesuffix("\n").removesuffix(CLOSE).partition("\n")
        yield unescape_role(role), unescape(said)


def _digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    open_row: list | None = None
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if not row["part"]:
                if open_row:
                    done.append(open_row)
                open_row = [row["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            for role, said in read_turns(row["text"]):
                open_row[1] += 1
                open_row[2].update(f"{role}\n{said}\n".encode())
            for span in row["loss"]:
                said = unescape(row["text"][span["start"] : span["start"] + span["length"]])
                open_row[3] += len(said)
                open_row[4].update(said.encode())
            open_row[5] += len(row["text"])
        yield _digest_rows(done, batch.schema.field("conv_id").type, names)
        kind = batch.schema.field("conv_id").type
    if open_row:
        yield _digest_rows([open_row], kind, names)


def _digest_rows(rows: list[list], kind: pa.DataType, names: list[str]) -> pa.RecordBatch:
    columns = list(zip(*[[r[0], r[1], r[2].hexdigest(), r[3], r[4].hexdigest(), r[5]] for r in rows])) or [[]] * 6
    types = [kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and read them back: counts and digests of turns and learned text."""
    formatted = format_conversations(turns)
    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.mapInArrow(
        _digested, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
