"""Remove passages that an earlier document already has: repeated windows of words.

1. Each partition counts its windows in a count-min sketch; the sketches are merged.
   A window is counted by its *anchor*, the smallest hash among the shorter word runs
   inside it.  Equal windows have equal anchors, so the count is never too low, and
   neighbouring windows mostly share one anchor, which is counted once.
2. A second pass sends on only windows whose anchor may occur twice, and groups them
   exactly by a 95-bit hash of their words.  A task keeps one row per distinct window;
   further ones in the same task are known repeats and bypass the group, so a passage
   that a third of all documents share has at most one row per task in its group.
3. Repeats go back to their documents, where the words they cover are dropped.

A document is named by ``doc_id``; rows repeating it should repeat its text.  Rows without an
id count as later than all others.  Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.llm.sketch import maybe_repeated, repeated_keys
from pulseboard.llm.words import U64, mix, run_hashes, split_words, text_slices

WINDOW = 13
LAST = np.iinfo(np.int64).max  # stands for a missing doc_id
HELD_WINDOWS = 2_000_000
BYTES_PER_KEY = 20  # of text, for each distinct anchor: sizes the sketch


def _window_anchors(hashes: np.ndarray, window: int) -> np.ndarray:
    """For each window, the smallest hash of the runs of about half its words inside it."""
    gram = window // 2 + 1
    grams = run_hashes(hashes, gram, seed=3)
    n = max(0, len(hashes) - window + 1)
    out = grams[:n].copy()
    for j in range(1, window - gram + 1):
        np.minimum(out, grams[j : j + n], out=out)
    return out


def _anchor_keys(window: int):
    def keys_of(column: pa.Array) -> Iterator[np.ndarray]:
        for part in text_slices(column):
            words = split_words(part.data, part.offsets)
            anchors = _window_anchors(words.hashes, window)
            text = words.text[: len(anchors)]
            whole = text == words.text[window - 1 :][: len(anchors)]
            fresh = np.ones(len(anchors), dtype=bool)
            fresh[1:] = (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])
            yield anchors[whole & fresh]

    return keys_of


def _as_rows(text: np.ndarray, at: np.ndarray, high: np.ndarray, low: np.ndarray) -> pa.RecordBatch:
    """One row per distinct window, for its smallest document; runs of the others as known repeats."""
    order = np.lexsort((at, text, low, high))
    text, at, high, low = text[order], at[order], high[order], low[order]
    first = np.ones(len(text), dtype=bool)
    first[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
    # Occurrences in the smallest document itself stay open: only a smaller document elsewhere decides.
    group = np.cumsum(first) - 1
    is_open = text == text[first][group]
    known = np.flatnonzero(~is_open)
    known = known[np.lexsort((at[known], text[known]))]
    k_text, k_at = text[known], at[known]
    begins = np.ones(len(known), dtype=bool)
    begins[1:] = (k_text[1:] != k_text[:-1]) | (k_at[1:] != k_at[:-1] + 1)
    heads = np.flatnonzero(begins)
    lengths = np.diff(np.r_[heads, len(known)])
    k_text, k_at = k_text[heads], k_at[heads]
    spread = mix(k_text.astype(U64) * U64(0x9E3779B97F4A7C15) + k_at.astype(U64))
    columns = {
        "high": np.r_[high[is_open].view(np.int64), spread.view(np.int64)],
        "low": np.r_[low[is_open], np.full(len(heads), -1, dtype=np.int32)],
        "doc_id": np.r_[text[is_open], k_text],
        "at": np.r_[at[is_open], k_at].astype(np.int32),
        "known": np.r_[np.zeros(int(is_open.sum())), lengths].astype(np.int32),
    }
    return pa.RecordBatch.from_pydict(columns)


def repeated_windows(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, runs): runs of window starts that also start in a smaller doc_id.

    Each run is a long: the first word's index times 2**31 plus the number of starts.
    """
    texts = documents.select("doc_id", "text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    sketch = repeated_keys(texts.select("text"), _anchor_keys(window), size // BYTES_PER_KEY)

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            ids = batch.column("doc_id").fill_null(int(LAST)).to_numpy(zero_copy_only=False)
            for part in text_slices(batch.column("text")):
                words = split_words(part.data, part.offsets)
                anchors = _window_anchors(words.hashes, window)
                text = words.text[: len(anchors)]
                pick = np.flatnonzero(text == words.text[window - 1 :][: len(anchors)])
                pick = pick[maybe_repeated(sketch.value, anchors[pick])]
                if not len(pick):
                    continue
                begins = np.searchsorted(words.text, np.arange(part.last - part.first))
                high = run_hashes(words.hashes, window, seed=5)[pick]
                low = (run_hashes(words.hashes, window, seed=7)[pick] >> U64(33)).astype(np.int32)
                held.append((ids[part.first + text[pick]], pick - begins[text[pick]], high, low))
                n += len(pick)
                if n >= HELD_WINDOWS:
                    yield _as_rows(*map(np.concatenate, zip(*held)))
                    held, n = [], 0
        if n:
            yield _as_rows(*map(np.concatenate, zip(*held)))

    rows = texts.mapInArrow(candidates, "high long, low int, doc_id long, at int, known int")
    first = F.min("doc_id").over(Window.partitionBy("high", "low"))
    repeats = rows.withColumn("first", first).filter((F.col("known") > 0) | (F.col("doc_id") > F.col("first")))
    run = F.shiftleft(F.col("at").cast("long"), 31) + F.greatest("known", F.lit(1))
    return repeats.groupBy(F.nullif("doc_id", F.lit(int(LAST))).alias("doc_id")).agg(F.collect_list(run).alias("runs"))


def covered(runs: np.ndarray, window: int, n: int) -> np.ndarray:
    """Which of ``n`` items the windows of these runs of starts cover."""
    step = np.zeros(n + 1, dtype=np.int32)
    at, count = runs >> 31, runs & ((1 << 31) - 1)
    np.add.at(step, np.minimum(at, n), 1)
    np.add.at(step, np.minimum(at + count + window - 1, n), -1)
    return np.cumsum(step[:-1]) > 0


def drop_repeated_passages(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every document's words without those that a repeated window covers.

    Returns doc_id, n_words, n_removed and kept_text (the words left, joined by one space).  Rows without an id are
    neither changed nor compared.  Repeated rows count as one document; where rows repeat an id with another text, each loses the
    words at the places found for any of them.
    """
    runs = repeated_windows(documents.filter(F.col("doc_id").isNotNull()), window).withColumnRenamed("doc_id", "_id")
    texts = documents.select("doc_id", "text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_removed, kept = [], [], []
            for text, marks in zip(batch.column("text"), batch.column("runs")):
                words = (text.as_py() or "").encode().split()
                left = words
                if marks.is_valid:
                    gone = covered(marks.values.to_numpy(), window, len(words))
                    left = [words[i] for i in np.flatnonzero(~gone)]
                n_words.append(len(words))
                n_removed.append(len(words) - len(left))
                kept.append(b" ".join(left).decode())
            columns = [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "kept_text"])

    joined = texts.join(runs, F.col("doc_id") == F.col("_id"), "left").select("doc_id", "text", "runs")
    return joined.mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept_text string")
