"""Packing token sequences under several limits at once.

A training sequence has room for so many tokens, so many segments (pieces of
different documents, whose attention is kept apart) and so many tokens that
bear loss. Documents are cut where a limit is reached; what is left of them is
placed by the dot-product rule of vector bin packing: of the pieces that still
fit, the one whose needs point most in the direction of the room that is left.
When none fits, a piece is cut to fill the sequence, so almost nothing is
padded.

Each task packs the rows it reads, holding ``POOL_TOKENS`` tokens at a time.
Nothing is shuffled or gathered, and only the last sequence of a task stays
partly empty. Rows must come from files or a checkpoint, so that a task that is
run again reads them in the same order.
"""

from __future__ import annotations

import functools
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chairtime.llm import bpe
from chairtime.llm.batches import parts
from chairtime.llm.vocabulary import WORDS, parse_vocabulary, vocabulary_file

POOL_TOKENS = 2_000_000
#: Gaps shorter than this are padded rather than filled with a cut piece.
LEAST_CUT = 8
#: Runs of blanks that the fast tokenizer's pattern can't step back over.
_LONG_BLANK = re.compile(r"\s{5000}")


@dataclass(frozen=True)
class Limits:
    """Room of one sequence: tokens, segments and loss-bearing tokens."""

    tokens: int = 1024
    segments: int = 256
    loss: int = 1024


@dataclass
class Piece:
    """Part of a document: row ``doc``, its ids from ``start`` on; the first ``prompt`` of them bear no loss."""

    doc: int
    start: int
    length: int
    prompt: int

    @property
    def need(self) -> tuple[int, int, int]:
        return self.length, 1, self.length - self.prompt

    def cut(self, tokens: int, loss: int) -> tuple[Piece, Piece | None]:
        """The longest head within the limits, and the rest."""
        n = min(self.length, tokens, self.prompt + loss)
        if n == self.length:
            return self, None
        head = Piece(self.doc, self.start, n, min(n, self.prompt))
        return head, Piece(self.doc, self.start + n, self.length - n, max(0, self.prompt - n))


@dataclass
class Packer:
    """Fills one sequence after the other; ``placed`` gets (piece, sequence, offset)."""

    limits: Limits
    sequence: int = 0
    waiting: dict[tuple[int, int, int], list[Piece]] = field(default_factory=lambda: defaultdict(list))

    def add(self, piece: Piece) -> Iterator[tuple[Piece, int, int]]:
        """Full sequences are cut off at once; the rest of the document waits."""
        rest: Piece | None = piece
        while rest:
            head, rest = rest.cut(self.limits.tokens, self.limits.loss)
            if head.length == self.limits.tokens:
                yield head, self.sequence, 0
                self.sequence += 1
            else:
                self.waiting[head.need].append(head)

    def pack(self) -> Iterator[tuple[Piece, int, int]]:
        """Place everything that waits."""
        size = np.array([self.limits.tokens, self.limits.segments, self.limits.loss], float)
        if self.waiting:
            kinds = list(self.waiting)
            needs = np.array(kinds)
            left = np.array([len(self.waiting[k]) for k in kinds])
            while left.any():
                room, offset = size.copy(), 0
                while room[0] > 0 and room[1] > 0 and left.any():
                    fits = (left > 0) & (needs <= room).all(1)
                    if fits.any():
                        best = int(np.where(fits, needs @ (room / size**2), -1).argmax())
                        piece, rest = self.waiting[kinds[best]].pop(), None
                        left[best] -= 1
                    elif min(room[0], room[2]) >= LEAST_CUT:
                        best = int(np.where(left > 0, needs[:, 0], -1).argmax())
                        piece, rest = self.waiting[kinds[best]].pop().cut(int(room[0]), int(room[2]))
                        left[best] -= 1
                    else:
                        break
                    yield piece, self.sequence, offset
                    offset += piece.length
                    room -= piece.need
                    if rest:
                        at = np.flatnonzero((needs == rest.need).all(1))
                        self.waiting[rest.need].append(rest)
                        if len(at):
                            left[at[0]] += 1
                        else:
                            kinds.append(rest.need)
                            needs, left = np.vstack([needs, rest.need]), np.append(left, 1)
                self.sequence += 1
            self.waiting.clear()


@functools.lru_cache(maxsize=1)
def _encoding(content: bytes) -> tiktoken.Encoding:
    vocabulary = parse_vocabulary(content)
    return tiktoken.Encoding("file", pat_str=WORDS, mergeable_ranks=vocabulary.ids, special_tokens=vocabulary.special)


def token_ids(text: str | None, content: bytes) -> np.ndarray:
    """The ids of a whole text as little-endian 32-bit integers; ``content`` is a vocabulary file's."""
    if text and _LONG_BLANK.search(text):
        return np.frombuffer(next(bpe.TrieEncoder(parse_vocabulary(content)).encode([text])), "<i4")
    return _encoding(content).encode_to_numpy(text or "", allowed_special="all").astype("<i4")


def pack(
    df: DataFrame,
    id_col: str,
    text_col: str,
    tokenizer_path: str,
    prompt_col: str | None = None,
    end_id: int = 0,
    limits: Limits = Limits(),
) -> DataFrame:
    """Place the token ids of every row, followed by ``end_id``, into sequences.

    A row is its prompt, whose tokens bear no loss, and its text. One row per
    piece comes back: the row's id, ``start`` (ids of the row before it),
    ``length``, ``ids`` (little-endian 32-bit integers), ``row_tokens``,
    ``sequence_id`` (unique, with gaps between tasks) and ``offset`` within the
    sequence. NULL and empty texts still have their end. Rows that repeat are
    packed as often as they come; other columns are left out.
    """
    key = df.schema[id_col]
    prompt = F.lit("") if prompt_col is None else F.col(prompt_col)
    rows = df.select(F.col(id_col), F.col(text_col).alias("_text"), prompt.alias("_prompt"))
    arrow_type = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[key.dataType.simpleString()]
    names = [id_col, "start", "length", "ids", "row_tokens", "sequence_id", "offset"]
    schema = pa.schema(
        zip(names, [arrow_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()])
    )
    content = vocabulary_file(tokenizer_path)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(limits, TaskContext.get().partitionId() << 36)
        keys: list = []
        docs: list[np.ndarray] = []
        ready: list[tuple[Piece, int, int]] = []

        def flush() -> pa.RecordBatch:
            pieces = [*ready, *packer.pack()]
            columns = zip(
                *(
                    (keys[p.doc], p.start, p.length, docs[p.doc][p.start : p.start + p.length].tobytes(), len(docs[p.doc]), s, o)
                    for p, s, o in pieces
                )
            )
            for done in (ready, keys, docs):
                done.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

        held = 0
        for batch in parts(batches):
            for key_value, text, masked in zip(*(column.to_pylist() for column in batch.columns)):
                start = token_ids(masked, content)
                keys.append(key_value)
                docs.append(np.concatenate([start, token_ids(text, content), np.array([end_id], "<i4")]))
                ready += packer.add(Piece(len(docs) - 1, 0, len(docs[-1]), len(start)))
                held += len(docs[-1])
                if held >= POOL_TOKENS:
                    yield flush()
                    held = 0
        if docs:
            yield flush()

    out = f"`{id_col}` {key.dataType.simpleString()}, start long, length long, ids binary, row_tokens long, sequence_id long, offset long"
    return rows.mapInArrow(placed, out)
