"""Count-min sketches of 64-bit keys, built per partition, merged by a shuffle.

Each task counts the keys it meets in its own sketch and sends the touched cells,
two bytes each.  Tasks that own a range of cells add the partial sketches up and
keep one bit per cell: counted at least twice.  The merged bits have a fixed
largest size, so they may be broadcast.  Counts are only ever too high, so a key
that occurs twice is always reported; a fuller sketch reports more others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from pulseboard.llm.words import U64, mix

ROWS = 2
BLOCK_BITS = 16
MIN_LOG_WIDTH, MAX_LOG_WIDTH = 18, 29  # at most 2 * 64 MB of bits
HELD_KEYS = 4_000_000

KeysOf = Callable[[pa.Array], Iterable[np.ndarray]]


def _cells(keys: np.ndarray, row: int, log_width: int) -> np.ndarray:
    return mix(keys + U64(row * 0x632BE59BD9B4E019 + 1)) >> U64(64 - log_width)


def _partial(keys: np.ndarray, log_width: int) -> Iterator[pa.RecordBatch]:
    """The partition's sketch as (block, cells): a cell counted c times is sent min(c, 2) times."""
    for row in range(ROWS):
        cells = np.sort(_cells(keys, row, log_width))
        twice = np.ones(len(cells), dtype=bool)
        twice[2:] = cells[2:] != cells[:-2]
        cells = cells[twice]
        blocks = (cells >> U64(BLOCK_BITS)).astype(np.int64)
        cuts = np.flatnonzero(np.r_[True, blocks[1:] != blocks[:-1]]) if len(blocks) else np.zeros(0, dtype=np.int64)
        low = cells.astype(np.uint16)
        parts = [p.tobytes() for p in np.split(low, cuts[1:])] if len(cuts) else []
        yield pa.RecordBatch.from_arrays(
            [pa.array(blocks[cuts] + (row << (log_width - BLOCK_BITS))), pa.array(parts, pa.binary())], ["block", "cells"]
        )


def _merge(parts: pd.DataFrame) -> pd.DataFrame:
    counts = np.bincount(np.frombuffer(b"".join(parts["cells"]), dtype=np.uint16), minlength=1 << BLOCK_BITS)
    return pd.DataFrame({"block": parts["block"].iloc[:1], "bits": [np.packbits(counts >= 2).tobytes()]})


def repeated_keys(texts: DataFrame, keys_of: KeysOf, expected: int) -> Broadcast:
    """Bits of the cells counted twice or more over all keys of a one-column frame of texts.

    ``expected`` keys set the width: four cells a key in each of the two rows, up to
    the largest width.
    """
    log_width = min(MAX_LOG_WIDTH, max(MIN_LOG_WIDTH, (4 * max(expected, 1) - 1).bit_length()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            for keys in keys_of(batch.column(0)):
                held.append(keys)
                n += len(keys)
                if n >= HELD_KEYS:
                    yield from _partial(np.concatenate(held), log_width)
                    held, n = [], 0
        if n:
            yield from _partial(np.concatenate(held), log_width)

    merged = texts.mapInArrow(count, "block long, cells binary").groupBy("block").applyInPandas(_merge, "block long, bits binary")
    size = 1 << (BLOCK_BITS - 3)
    bits = np.zeros(ROWS << (log_width - 3), dtype=np.uint8)
    for block, part in merged.collect():
        bits[block * size : (block + 1) * size] = np.frombuffer(part, dtype=np.uint8)
    return texts.sparkSession.sparkContext.broadcast(bits)


def maybe_repeated(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """False only for keys that occur once in the corpus."""
    log_width = (len(bits) // ROWS * 8).bit_length() - 1
    out = np.ones(len(keys), dtype=bool)
    for row in range(ROWS):
        cells = _cells(keys, row, log_width).astype(np.int64) + (row << log_width)
        out &= (bits[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8) & 1).astype(bool)
    return out
