"""Remove byte strings of a fixed length that also start anywhere else, by sorting suffixes.

Every string of ``length`` bytes holds an *anchor*: the smallest hash among the shorter strings
inside it, the leftmost on ties.  Equal strings have equal anchors at equal distances,
so only starts that share an anchor and a distance can match.  A count-min sketch finds
the anchors that may occur twice; only the text around these is sent on, to one group per
anchor.  Within a task, equal stretches are sent once and the others marked as repeats.

A notice that many documents hold between different texts would send all of them to one group.  Anchors
with more than ``CROWD`` different stretches are therefore counted first and split: the starts are cut
into blocks by their distance, and all bytes that the strings of a block have in common become part of the
anchor.  Equal strings still meet.  Blocks get narrower until no anchor is crowded; at one start a
block, the anchor is the whole string.

In a group, the suffixes at each distance are mergesorted.  Two suffixes are compared by their
common extension, found by binary search over prefix polynomial hashes, so a comparison
takes a logarithmic number of steps.  Neighbours that agree on the whole length are compared
byte by byte before they count as repeats.

Matches never cross documents.  Null texts are empty.  ``doc_id`` names a document, as in
``passage_dedup``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.llm.passage_dedup import LAST, covered
from pulseboard.llm.sketch import maybe_repeated, repeated_keys
from pulseboard.llm.words import BASE, U64, TextSlice, mix, powers, text_slices

LENGTH = 400
CODES = mix(np.arange(301, 557, dtype=U64))
INVERSE = pow(BASE, -1, 1 << 64)
POSITION_BITS = 28
HELD_BYTES = 64 << 20
GROUP_BYTES = 8 << 20
CROWD = 4000
FOUND = "doc_id long, at long, count long"


class PrefixHashes:
    """Polynomial hashes of all prefixes, from which any substring's hash follows in constant time."""

    def __init__(self, data: np.ndarray) -> None:
        self.sums = np.zeros(len(data) + 1, dtype=U64)
        np.cumsum(CODES[data] * powers(BASE, len(data)), out=self.sums[1:])
        self.shift = powers(INVERSE, len(data) + 1)

    def of(self, starts: np.ndarray, size: int | np.ndarray) -> np.ndarray:
        return (self.sums[starts + size] - self.sums[starts]) * self.shift[starts]


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbours, in linear time whatever the width."""
    n = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(U64).max, dtype=U64)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def anchored_starts(part: TextSlice, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of starts with one anchor: (text, first start, last start, anchor position), and the anchors' hashes."""
    none = np.zeros(0, dtype=np.int64)
    if len(part.data) < length:
        return np.zeros((4, 0), dtype=np.int64), none.astype(U64)
    gram = max(1, length * 2 // 5)
    hashes = PrefixHashes(part.data)
    grams = mix((hashes.sums[gram:] - hashes.sums[:-gram]) * hashes.shift[:-gram])
    bits = max(POSITION_BITS, len(grams).bit_length())
    ranked = (grams >> U64(bits) << U64(bits)) | np.arange(len(grams), dtype=U64)
    anchors = (_sliding_min(ranked, length - gram + 1) & U64((1 << bits) - 1)).astype(np.int64)
    text = np.searchsorted(part.offsets, np.arange(len(anchors)), side="right") - 1 if len(part.offsets) > 2 else np.zeros(len(anchors), dtype=np.int64)
    whole = np.arange(length, len(anchors) + length) <= part.offsets[text + 1]
    begins = whole.copy()
    begins[1:] &= (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1]) | ~whole[:-1]
    ends = whole.copy()
    ends[:-1] &= (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1]) | ~whole[1:]
    first, last = np.flatnonzero(begins), np.flatnonzero(ends)
    return np.stack([text[first], first, last, anchors[first]]), grams[anchors[first]]


def split_runs(part: TextSlice, runs: np.ndarray, keys: np.ndarray, crowded: np.ndarray, width: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The runs of crowded anchors cut into blocks of ``width`` distances, under anchors made longer; others stay."""
    split = np.isin(keys, crowded)
    if not split.any():
        return runs, keys
    text, first, last, anchor = runs[:, split]
    far, near = (anchor - first) // width, (anchor - last) // width
    n = far - near + 1
    row = np.repeat(np.arange(len(n)), n)
    block = far[row] - (np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n))
    closest = anchor[row] - block * width
    farthest = closest - width + 1
    common = PrefixHashes(part.data).of(closest, length - width + 1)
    pieces = np.stack([text[row], np.maximum(first[row], farthest), np.minimum(last[row], closest), anchor[row]])
    longer = mix(keys[split][row] + mix(common + block.astype(U64)))
    return np.concatenate([runs[:, ~split], pieces], axis=1), np.concatenate([keys[~split], longer])


def sort_suffixes(data: np.ndarray, suffixes: np.ndarray, segments: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Mergesort the suffixes of each segment by their first ``length`` bytes.

    ``segments`` is sorted and says which segment each suffix belongs to.  Returns the order and, for each
    place in it, whether the suffix equals the one before it there.
    """
    hashes = PrefixHashes(data)

    def common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        same, step = np.zeros(len(a), dtype=np.int64), 1 << (length.bit_length() - 1)
        while step:
            fits = np.flatnonzero(same + step <= length)
            x, y = a[fits] + same[fits], b[fits] + same[fits]
            same[fits[hashes.of(x, step) == hashes.of(y, step)]] += step
            step >>= 1
        return same

    def compare(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        same = common(a, b)
        at = np.minimum(same, length - 1)
        return np.where(same == length, 0, data[a + at].astype(np.int16) - data[b + at])

    heads = np.flatnonzero(np.r_[True, segments[1:] != segments[:-1]])
    sizes = np.diff(np.r_[heads, len(segments)])
    begin, end = np.repeat(heads, sizes), np.repeat(heads + sizes, sizes)
    order, width = np.arange(len(suffixes)), 1
    while (sizes > width).any():
        at = np.arange(len(order))
        run = (at - begin) // width
        other = begin + (run ^ 1) * width
        moving = np.flatnonzero(other < end)
        low, high = other[moving].copy(), np.minimum(other + width, end)[moving]
        own, after = suffixes[order[moving]], (run[moving] & 1).astype(bool)
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) >> 1
            sign = compare(suffixes[order[middle]], own[open_])
            below = (sign < 0) | ((sign == 0) & after[open_])
            low[open_[below]] = middle[below] + 1
            high[open_[~below]] = middle[~below]
        place = at.copy()
        pair = begin[moving] + (run[moving] & ~1) * width
        place[moving] = pair + (at[moving] - begin[moving] - run[moving] * width) + (low - other[moving])
        merged = np.empty_like(order)
        merged[place] = order
        order, width = merged, width * 2
    equal = np.zeros(len(order), dtype=bool)
    near = np.flatnonzero(segments[1:] == segments[:-1])
    a, b = suffixes[order[near]], suffixes[order[near + 1]]
    same = np.flatnonzero(common(a, b) == length)
    views = np.lib.stride_tricks.sliding_window_view(data, length)
    for i in range(0, len(same), 20_000):
        part = same[i : i + 20_000]
        equal[near[part] + 1] = (views[a[part]] == views[b[part]]).all(axis=1)
    return order, equal


def _repeats_in_group(table: pa.Table, length: int) -> pa.Table:
    """Runs of starts that occur twice among the stretches of text of a group of anchors."""
    doc, at, count, known = (table.column(c).to_numpy() for c in ("doc_id", "at", "count", "known"))
    out = [(doc[known], at[known], count[known])]
    with_text = table.filter(pa.compute.is_valid(table.column("stretch"))) if len(table) else table
    if len(with_text):
        key, doc, at, count, before, known = (with_text.column(c).to_numpy() for c in ("key", "doc_id", "at", "count", "before", "known"))
        column = with_text.column("stretch").combine_chunks().cast(pa.large_binary())
        part = next(text_slices(column, limit=1 << 62))
        starts, sizes = part.offsets[:-1], np.diff(part.offsets)
        content = PrefixHashes(part.data).of(starts, sizes)
        # Equal stretches repeat from end to end; one of each stays to meet the others.
        order = np.lexsort((content, sizes, before, key))
        twin = np.zeros(len(order), dtype=bool)
        a, b = order[:-1], order[1:]
        twin[1:] = (content[a] == content[b]) & (sizes[a] == sizes[b]) & (before[a] == before[b]) & (key[a] == key[b])
        for i in np.flatnonzero(twin):
            x, y = order[i - 1], order[i]
            twin[i] = (part.data[starts[x] : starts[x] + sizes[x]] == part.data[starts[y] : starts[y] + sizes[y]]).all()
        whole = np.zeros(len(order), dtype=bool)
        whole[order[twin]] = True
        whole[order[np.flatnonzero(twin) - 1]] = True
        fresh = whole & ~known
        out.append((doc[fresh], at[fresh], count[fresh]))
        left = np.sort(order[~twin])
        left = left[np.isin(key[left], key[left][np.flatnonzero(_repeated(key[left]))])]
        if len(left):
            n = count[left]
            row = np.repeat(left, n)
            step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            suffixes, distance = starts[row] + step, before[row] - step
            sorting = np.lexsort((distance, key[row]))
            segment = np.cumsum(np.r_[False, (np.diff(distance[sorting]) != 0) | (key[row][sorting][1:] != key[row][sorting][:-1])])
            many = np.bincount(segment)[segment] > 1
            sorting, segment = sorting[many], segment[many]
            if len(sorting):
                order, equal = sort_suffixes(part.data, suffixes[sorting], segment, length)
                hit = equal.copy()
                hit[:-1] |= equal[1:]
                found = sorting[order[hit]]
                found = np.sort(found[~(whole | known)[row[found]]])
                heads = np.flatnonzero(np.r_[True, (np.diff(found) != 1) | (np.diff(row[found]) != 0)]) if len(found) else found
                lengths = np.diff(np.r_[heads, len(found)]) if len(found) else found
                found = found[heads]
                out.append((doc[row[found]], at[row[found]] + step[found], lengths))
    return pa.table([pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*out)], names=["doc_id", "at", "count"])


def _repeated(keys: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[inverse] > 1


def stretches_by_anchor(documents: DataFrame, length: int = LENGTH, crowd: int = CROWD) -> DataFrame:
    """The text around anchors that may occur twice, with the group in which each anchor's stretches meet."""
    texts = documents.select("doc_id", "text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    splits: list[tuple[np.ndarray, int]] = []

    def anchored(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
        runs, keys = anchored_starts(part, length)
        for crowded, width in splits:
            runs, keys = split_runs(part, runs, keys, crowded, width, length)
        return runs, keys

    def keys_of(column: pa.Array) -> Iterator[np.ndarray]:
        for part in text_slices(column):
            yield anchored(part)[1]

    def different(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text")):
                runs, keys = anchored(part)
                pick = np.flatnonzero(maybe_repeated(sketch.value, keys))
                _, first, last, anchor = runs[:, pick]
                content = mix(PrefixHashes(part.data).of(first, last - first + length) + (anchor - first).astype(U64))
                yield pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in (keys[pick], content)], ["key", "content"])

    expected, sent_bytes = 4 * size // length, size
    sketch = repeated_keys(texts.select("text"), keys_of, expected)
    for width in sorted({max(1, length * 3 // 20), max(1, length // 50), 1}, reverse=True):
        counts = texts.select("text").mapInArrow(different, "key long, content long").distinct().groupBy("key").count()
        crowded = counts.filter(F.col("count") > crowd).toPandas()
        if crowded.empty:
            break
        splits.append((crowded["key"].to_numpy().view(U64), width))
        pieces = int(crowded["count"].sum()) * (length // width)
        expected, sent_bytes = expected + pieces, sent_bytes + pieces * (length + width)
        sketch = repeated_keys(texts.select("text"), keys_of, expected)
    groups = 1 + sent_bytes // GROUP_BYTES

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: dict[tuple[int, int, bytes], int] = {}
        rows: list[list] = []
        held = 0
        names = ["key", "doc_id", "at", "count", "before", "known", "stretch"]
        types = [pa.int64()] * 5 + [pa.bool_(), pa.binary()]

        def flush() -> Iterator[pa.RecordBatch]:
            for i in range(0, len(rows), 20_000):
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows[i : i + 20_000]), types)], names)

        for batch in batches:
            ids = batch.column("doc_id").fill_null(int(LAST)).to_pylist()
            for part in text_slices(batch.column("text")):
                runs, hashes = anchored(part)
                pick = np.flatnonzero(maybe_repeated(sketch.value, hashes))
                data = part.data.tobytes()
                for (text, first, last, anchor), key in zip(runs[:, pick].T.tolist(), hashes[pick].view(np.int64).tolist()):
                    stretch = data[first : last + length]
                    row = [key, ids[part.first + text], first - int(part.offsets[text]), last - first + 1, anchor - first, False, stretch]
                    same = sent.setdefault((key, anchor - first, stretch), len(rows))
                    if same != len(rows):
                        rows[same][5] = True
                        if rows[-1][6] is None and rows[-1][1] == row[1] and rows[-1][2] + rows[-1][3] == row[2]:
                            rows[-1][3] += row[3]
                            continue
                        row[0], row[5], row[6] = hash((row[1], row[2])), True, None
                    else:
                        held += len(stretch)
                    rows.append(row)
                if held > HELD_BYTES:
                    yield from flush()
                    sent, rows, held = {}, [], 0
        yield from flush()

    schema = "key long, doc_id long, at long, count long, before long, known boolean, stretch binary"
    return texts.mapInArrow(stretches, schema).withColumn("group", F.pmod("key", F.lit(groups)))


def repeated_strings(documents: DataFrame, length: int = LENGTH, crowd: int = CROWD) -> DataFrame:
    """(doc_id, runs): runs of starts of strings that start elsewhere too, packed as in ``passage_dedup``."""
    rows = stretches_by_anchor(documents, length, crowd)
    found = rows.groupBy("group").applyInArrow(lambda table: _repeats_in_group(table, length), FOUND)
    run = F.shiftleft("at", 31) + F.col("count")
    return found.groupBy(F.nullif("doc_id", F.lit(int(LAST))).alias("doc_id")).agg(F.collect_list(run).alias("runs"))


def drop_repeated_strings(documents: DataFrame, length: int = LENGTH, crowd: int = CROWD) -> DataFrame:
    """Every document's bytes without those that a repeated string covers.

    Returns doc_id, n_bytes, n_removed, n_spans (stretches removed) and kept (the bytes left, joined).  Rows without an
    id are neither changed nor compared.  Where rows repeat an id, each loses the bytes at the places found for any of them.
    """
    runs = repeated_strings(documents.filter(F.col("doc_id").isNotNull()), length, crowd).withColumnRenamed("doc_id", "_id")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, marks in zip(batch.column("text"), batch.column("runs")):
                data, n_spans = (text.as_py() or "").encode(), 0
                left = data
                if marks.is_valid:
                    gone = covered(marks.values.to_numpy(), length, len(data))
                    n_spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                    left = np.frombuffer(data, dtype=np.uint8)[~gone].tobytes()
                rows.append((len(data), len(data) - len(left), n_spans, left))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 3 + [pa.binary()])]
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = documents.select("doc_id", "text").join(runs, F.col("doc_id") == F.col("_id"), "left").select("doc_id", "text", "runs")
    return joined.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
