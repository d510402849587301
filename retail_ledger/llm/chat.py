"""Chat formatting by columnar byte assembly.

A turn becomes ``<|im_start|>role\\ntext<|im_end|>\\n``.  For a batch of turns, the lengths of
all headers, texts and footers give their places in one preallocated buffer; numpy computes
the indices and copies each column's bytes in one scatter, without a loop over turns.

Every turn is formatted where it lies: a conversation is its turns' pieces in order, so no
conversation has to fit into one task, however long it is.  Control strings inside texts are
escaped by a backslash after their first character (``<\\\\|im_end|>``) and so never end a turn.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
#: What a tokenizer or another template may take for control, without the first character.
CONTROL = r"\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\]"


def escape(texts: pa.Array) -> pa.Array:
    """Add a backslash inside each control string; existing ones there are kept, so it is reversible."""
    return pc.replace_substring_regex(texts, rf"([<\[])(\\*)({CONTROL})", r"\1\\\2\3")


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return re.sub(rf"([<\[])\\(\\*)({CONTROL})", r"\1\2\3", text)


def _bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if len(column) and offsets[-1] > offsets[0] else np.zeros(0, np.uint8)
    return data, np.diff(offsets)


def assemble(columns: list[pa.Array]) -> pa.Array:
    """Join string columns row by row into one preallocated buffer; nulls are empty."""
    parts = [_bytes(c) for c in columns]
    lengths = np.column_stack([n for _, n in parts]) if parts else np.zeros((0, 0), np.int64)
    ends = np.cumsum(lengths.ravel()).reshape(lengths.shape)
    out = np.empty(int(ends[-1, -1]) if len(ends) else 0, np.uint8)
    for i, (data, n) in enumerate(parts):
        shift = ends[:, i] - n - (np.cumsum(n) - n)  # from a byte's place in its column to that in the output
        out[np.arange(len(data)) + np.repeat(shift, n)] = data
    offsets = np.concatenate([[0], ends[:, -1]]) if len(ends) else np.zeros(1, np.int64)
    return pa.LargeStringArray.from_buffers(len(lengths), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(out))


def format_turns(turns: DataFrame) -> DataFrame:
    """Format ``conv_id, turn, role, text`` rows: ``conv_id, turn, piece, loss_start, loss_end``.

    The pieces of a conversation, by turn, make up its text.  The loss mask is the range of
    characters from ``loss_start`` up to ``loss_end`` of the piece: the text of an assistant
    turn, empty for others.  Null roles and texts are empty; other columns are ignored.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            role, text = escape(pc.fill_null(batch.column("role"), "")), escape(pc.fill_null(batch.column("text"), ""))
            n = len(batch)
            pieces = assemble([pa.array([OPEN] * n, pa.string()), role, pa.array(["\n"] * n, pa.string()), text, pa.array([CLOSE + "\n"] * n, pa.string())])
            start = pc.add(pc.utf8_length(role), len(OPEN) + 1).cast(pa.int64())
            mine = pc.equal(role, "assistant")
            end = pc.if_else(mine, pc.add(start, pc.utf8_length(text).cast(pa.int64())), start)
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("turn"), pieces.cast(pa.string()), start, end], ["conv_id", "turn", "piece", "loss_start", "loss_end"]
            )

    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(write, "conv_id long, turn long, piece string, loss_start long, loss_end long")


class _Reader:
    """Reads one formatted conversation piece by piece and digests what it says."""

    turn = re.compile(rf"{re.escape(OPEN)}(.*?)\n(.*?){re.escape(CLOSE)}\n", re.DOTALL)

    def __init__(self) -> None:
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.chars = 0
        self.rest = ""

    def feed(self, text: str, masked: str) -> None:
        self.chars += len(text)
        self.rest += text
        at = 0
        for found in self.turn.finditer(self.rest):
            at = found.end()
            self.n_turns += 1
            self.turns.update(f"{unescape(found[1])}\n{unescape(found[2])}\n".encode("utf-8", "surrogatepass"))
        self.rest = self.rest[at:]
        said = unescape(masked)
        self.loss_chars += len(said)
        self.loss.update(said.encode("utf-8", "surrogatepass"))

    def row(self, conv_id: int | None) -> tuple:
        return conv_id, self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars


def read_conversations(pieces: DataFrame) -> DataFrame:
    """Parse formatted conversations back: turn count, and sizes and digests of texts and loss mask.

    Pieces stream through in order of turn; a task holds one batch and one open turn, so the
    length of a conversation doesn't matter.  Turns of the same number are read by text.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_id, reader = None, None
        for batch in batches:
            done = []
            for conv_id, piece, start, end in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "piece", "loss_start", "loss_end")), strict=True):
                if reader is None or conv_id != open_id:
                    if reader is not None:
                        done.append(reader.row(open_id))
                    open_id, reader = conv_id, _Reader()
                reader.feed(piece, piece[start:end])
            if done:
                yield pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*done, strict=True)), strict=True)))
        if reader is not None:
            yield pa.RecordBatch.from_pydict({k: [v] for k, v in zip(names, reader.row(open_id), strict=True)})

    kind = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return pieces.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "piece").mapInArrow(read, kind)
