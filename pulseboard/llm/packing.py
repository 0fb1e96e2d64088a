"""Pack tokenised documents into windows of a fixed number of tokens with little padding.

Each document is its token ids and an end token.  Windows that a document fills alone are cut
off first.  What remains of each document is packed by minimum bin slack: the longest
remainder opens a window, and a subset-sum table over the lengths still open, kept as
one bit set per length, finds the multiset that fills the window closest to capacity.  The counts
of that multiset are traced back through the bit sets, and the same multiset is used
again while the counts last.

Only lengths travel: texts are tokenised where they are read.  Documents are dealt by id into
groups of about ``GROUP`` documents, each packed by one task, so that a group's memory is
bounded and at most a few windows a group have padding.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.llm.bpe import encoder, share_vocabulary

WINDOW = 2048
END_ID = 1
GROUP = 50_000
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def fill_window(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many of each length to take so that their sum is the largest up to ``capacity``.

    ``counts`` has the open number of each length.  Copies of a length are joined into
    bundles of 1, 2, 4, ... so that few bit sets are needed; the search ends early once
    the capacity itself is reached.
    """
    reach, full = 1, (1 << (capacity + 1)) - 1
    steps: list[tuple[int, int, int]] = []  # length, bundle, sums reachable before it
    for length in sorted(counts, reverse=True):
        left, bundle = min(counts[length], capacity // length), 1
        while left > 0 and not reach >> capacity:
            take = min(bundle, left)
            steps.append((length, take, reach))
            reach |= (reach << (length * take)) & full
            left, bundle = left - take, bundle * 2
        if reach >> capacity:
            break
    total = reach.bit_length() - 1
    chosen: dict[int, int] = defaultdict(int)
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] += take
            total -= length * take
    return dict(chosen)


def pack_lengths(lengths: np.ndarray, window: int) -> list[list[int]]:
    """Indices of ``lengths`` (each from 1 to ``window``) by window, every index once."""
    open_items: dict[int, list[int]] = defaultdict(list)
    for i in np.argsort(lengths, kind="stable")[::-1].tolist():
        open_items[int(lengths[i])].append(i)
    bins: list[list[int]] = []
    while open_items:
        longest = max(open_items)
        counts = {n: len(items) - (n == longest) for n, items in open_items.items() if n <= window - longest}
        chosen = fill_window({n: c for n, c in counts.items() if c}, window - longest)
        chosen[longest] = chosen.get(longest, 0) + 1
        for _ in range(min(len(open_items[n]) // c for n, c in chosen.items())):
            bins.append([open_items[n].pop() for n, c in chosen.items() for _ in range(c)])
        for n in chosen:
            if not open_items[n]:
                del open_items[n]
    return bins


def token_pieces(documents: DataFrame, vocabulary_path: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Cut each document's ids into whole windows and a remainder."""
    vocabulary = share_vocabulary(documents.sparkSession, vocabulary_path)
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with encoder(vocabulary) as words:
            for batch in batches:
                rows = []
                for doc_id, ids in zip(batch.column("doc_id").to_pylist(), words.encode(batch.column("text"))):
                    ids += end
                    for at in range(0, len(ids), 4 * window):
                        piece = ids[at : at + 4 * window]
                        rows.append((doc_id, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4))
                columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
                if rows:
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return documents.select("doc_id", "text").mapInArrow(cut, PIECES)


def pack_documents(
    documents: DataFrame, vocabulary_path: str, window: int = WINDOW, end_id: int = END_ID, group: int = GROUP
) -> DataFrame:
    """Place every token of every document in one sequence of at most ``window`` tokens.

    Returns one row per piece of a document: where it starts in the document, its length, the
    CRC-32 of its ids, the document's token count, and the sequence and offset where it
    lies.  Null and empty texts are just an end token; an empty table gives no rows.  Repeated rows are packed as often
    as they occur, and other columns are ignored.
    """
    groups = max(1, -(-documents.count() // group))
    pieces = token_pieces(documents, vocabulary_path, window, end_id)
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id"), F.lit(groups)))

    def pack(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["doc_id", "start", "ids_crc32"], ignore_index=True)
        bins = pack_lengths(part["length"].to_numpy(), window)
        order = np.array([i for b in bins for i in b])
        out = part.iloc[order].reset_index(drop=True)
        sequence = np.repeat(np.arange(len(bins)), [len(b) for b in bins])
        ends = out["length"].cumsum() - out["length"]
        out["offset"] = ends - ends.groupby(sequence).transform("min")
        out["sequence_id"] = sequence + out["group"] * (1 << 32)
        return out.drop(columns="group")

    return dealt.groupBy("group").applyInPandas(pack, PIECES + ", offset long, sequence_id long")
