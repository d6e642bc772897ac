"""Similarity digests of texts from their least probable byte windows.

Every window of 16 bytes has an entropy, and some entropies are rarer than
others in a corpus. Among 16 neighbouring windows the rarest wins, the leftmost
of equals; windows that win often are the text's features. Texts whose windows
all fit into one filter keep every window, and those under 64 bytes also every
run of 4 bytes, so that short texts that share a part share features. They go into Bloom
filters of 2,048 bits, 160 to a filter, chained as the text grows. Two digests
are compared by the share of bits they have in common beyond what chance gives.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chairtime.llm.batches import parts

WINDOW = 16
#: Texts of fewer bytes also have every run of ``SHORT_WINDOW`` bytes as a feature.
SHORT, SHORT_WINDOW = 64, 4
LEVELS = 1000
#: Windows of lower entropy are runs of few signs and say nothing about a text.
LEAST_LEVEL = 100
LEAST_WINS = 4
FILTER_BITS, FILTER_FEATURES, HASHES = 2048, 160, 5
#: Filters of a digest compared at once with all of the other.
COMPARED = 256
#: Bytes of text looked at together.
RUN_BYTES = 1 << 18

_counts = np.arange(WINDOW + 1)
_weights = np.round(1024 * _counts * np.log2(np.maximum(_counts, 1))).astype(np.int64)
#: What the nth equal byte of a window adds to the sum of n * log2(n).
_GAIN = np.diff(_weights, prepend=0)


def entropy_levels(text: np.ndarray) -> np.ndarray:
    """Entropy of the window that starts at each byte, from 0 (one sign) to 1000 (all different)."""
    after, before = np.ones(len(text), np.uint8), np.ones(len(text), np.uint8)
    for lag in range(1, WINDOW):
        same = text[:-lag] == text[lag:]
        after[:-lag] += same
        before[lag:] += same
    entered = np.cumsum(_GAIN[before])[WINDOW - 1 :]
    left = np.concatenate([[0], np.cumsum(_GAIN[after])[:-WINDOW]])
    return LEVELS - (entered - left) * LEVELS // _weights[WINDOW]


def _runs(texts: Iterator[str | None]) -> Iterator[list[bytes]]:
    run, size = [], 0
    for text in texts:
        run.append((text or "").encode())
        size += len(run[-1])
        if size >= RUN_BYTES:
            yield run
            run, size = [], 0
    if run:
        yield run


def level_counts(texts: DataFrame, text_col: str) -> list[int]:
    """How many windows of all texts have each entropy level: the corpus's measure of rarity."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LEVELS + 1, np.int64)
        for batch in batches:
            for run in _runs(t.as_py() for t in batch.column(0)):
                whole = np.frombuffer(b"".join(run), np.uint8)
                if len(whole) >= WINDOW:
                    levels, end = entropy_levels(whole), 0
                    inside = np.zeros(len(whole), bool)
                    for t in run:
                        inside[end : end + max(0, len(t) - WINDOW + 1)] = True
                        end += len(t)
                    total += np.bincount(levels[inside[: len(levels)]], minlength=LEVELS + 1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(LEVELS + 1)), pa.array(total)], ["level", "windows"])

    found = texts.select(text_col).mapInArrow(count, "level long, windows long").groupBy("level").sum("windows").collect()
    by_level = {level: windows for level, windows in found}
    return [by_level.get(n, 0) for n in range(LEVELS + 1)]


def _features(run: list[bytes], order: np.ndarray) -> Iterator[list[int]]:
    """Hashes of each text's features, in order of their place."""
    whole = b"".join(run)
    signs = np.frombuffer(whole, np.uint8)
    wins = np.zeros(len(signs), np.int64)
    if len(signs) >= WINDOW:
        valid, end = np.zeros(len(signs) + WINDOW, bool), 0
        for text in run:
            valid[end : end + max(0, len(text) - WINDOW + 1)] = True
            end += len(text)
        rank = np.full(len(valid), LEVELS + 2, np.int64)
        levels = entropy_levels(signs)
        rank[: len(levels)] = order[levels]
        rank[~valid] = LEVELS + 2
        # A text's last 15 bytes start no window, so runs of 16 starts that
        # begin in a text never see the next one's windows.
        lowest = rank * len(valid) + np.arange(len(valid))
        for step in (1, 2, 4, 8):
            lowest = np.minimum(lowest[:-step], lowest[step:])
        winners = lowest[valid[: len(lowest)]] % len(valid)
        wins = np.bincount(winners, minlength=len(signs))[: len(signs)]
    end = 0
    for text in run:
        own = wins[end : end + len(text)]
        starts = len(text) - WINDOW + 1
        if starts > FILTER_FEATURES:
            chosen = np.flatnonzero(own >= min(LEAST_WINS, own.max()))
        elif starts > 0:
            telling = np.flatnonzero(rank[end : end + starts] <= LEVELS)
            chosen = telling if len(telling) else np.arange(starts)
        else:
            chosen = np.arange(0)
        pieces = [text[n : n + WINDOW] for n in chosen.tolist()]
        if 0 < len(text) < SHORT:
            pieces += [text[n : n + SHORT_WINDOW] for n in range(max(1, len(text) - SHORT_WINDOW + 1))]
        yield list(dict.fromkeys(map(xxhash.xxh3_64_intdigest, pieces)))
        end += len(text)


def _filters(features: list[int]) -> str:
    if not features:
        return ""
    hashes = np.array(features, np.uint64)
    bits = np.zeros((-(-len(hashes) // FILTER_FEATURES), FILTER_BITS), np.uint8)
    for n in range(HASHES):
        at = (hashes >> np.uint64(11 * n)) % np.uint64(FILTER_BITS)
        bits[np.arange(len(hashes)) // FILTER_FEATURES, at.astype(np.int64)] = 1
    return base64.b64encode(np.packbits(bits, axis=1).tobytes()).decode()


def digest(text: Column | str, rarity: list[int]) -> Column:
    """The chained filters of a whole text, in base 64; empty for NULL and empty texts.

    ``rarity`` counts the windows of each entropy level (``level_counts``); only
    digests made with the same counts can be compared. Texts of up to
    ``SHORT_WINDOW`` bytes are one feature.
    """
    counts = np.array(rarity)
    order = np.argsort(np.argsort(counts, kind="stable"), kind="stable")
    order[:LEAST_LEVEL] = LEVELS + 1

    @F.arrow_udf("string")
    def digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in parts(batches):
            runs = _runs(t.as_py() for t in batch)
            yield pa.array([_filters(f) for run in runs for f in _features(run, order)], pa.string())

    return digests(text)


def likeness(one: str, other: str) -> float:
    """Share of the shorter digest's bits that the other has too, beyond chance: 0 to 1."""
    if one == other:
        return 1.0
    if not one or not other:
        return 0.0
    bits = [
        np.unpackbits(np.frombuffer(base64.b64decode(d), np.uint8).reshape(-1, FILTER_BITS // 8), axis=1).astype(np.float32)
        for d in sorted((one, other), key=lambda d: (len(d), d))
    ]
    set_bits = [b.sum(1) for b in bits]
    scores = []
    for n in range(0, len(bits[0]), COMPARED):
        common = bits[0][n : n + COMPARED] @ bits[1].T
        chance = np.outer(set_bits[0][n : n + COMPARED], set_bits[1]) / FILTER_BITS
        most = np.minimum.outer(set_bits[0][n : n + COMPARED], set_bits[1])
        scores.append(np.clip((common - chance) / np.maximum(most - chance, 1), 0, 1).max(1))
    return float(np.average(np.concatenate(scores), weights=set_bits[0]))


def similarity(one: Column | str, other: Column | str) -> Column:
    """How alike two digests are, from 0 to 1; two empty ones are equal."""

    @F.arrow_udf("double")
    def compared(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([likeness(x.as_py() or "", y.as_py() or "") for x, y in zip(a, b)], pa.float64())

    return compared(one, other)
