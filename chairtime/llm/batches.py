"""Arrow batches in small parts, so that a Python worker holds little text at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa

PART_BYTES = 4 << 20


def parts(batches: Iterable[pa.Array | pa.RecordBatch]) -> Iterator[pa.Array | pa.RecordBatch]:
    """The rows of all batches in order, in runs of about ``PART_BYTES``; a longer row is a run of its own."""
    for batch in batches:
        step = max(1, int(len(batch) * PART_BYTES / max(PART_BYTES, batch.nbytes)))
        for n in range(0, len(batch), step):
            yield batch[n : n + step] if isinstance(batch, pa.Array) else batch.slice(n, step)
