"""Near-duplicate documents by MinHash over word shingles, confirmed on full sets.

Circulant MinHash: one permutation scatters a document's shingles over a ring, and a
second one, shifted by 0, 1, 2, ... places, gives all signature coordinates.  The shifts
of one shingle lie side by side in memory, so a signature is a minimum over slices of
one array.  Bands of coordinates propose candidates; a link counts only if the full
shingle sets reach the similarity.

Documents with equal sets are represented by the smallest id, so only different texts
meet in the bands.  Each bucket names its most central document as hub, and the buckets of one hub form
a group.  There, documents are compared with the hub first and then only with those that
share a band and are not joined yet, so a large group of copies costs about one comparison a
document, and no link is lost between documents that share a bucket.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.llm.components import components
from pulseboard.llm.storage import stored
from pulseboard.llm.words import U64, lower_ascii, mix, run_hashes, split_words, text_slices
from pulseboard.operators.sizing import broadcast_if_small

SHINGLE = 5
PERCENT = 80
BANDS, BAND_ROWS = 40, 5  # a pair at 0.8 shares no band with probability 1e-7
RING_BITS = 20
CHUNK = 2048
BLOCK = 1000
SMALL_GROUPS = 2000  # documents of small groups in one task, about


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingle hashes; shorter texts are one shingle, texts without words none."""
    for part in text_slices(column):
        words = split_words(lower_ascii(part.data), part.offsets)
        runs = run_hashes(words.hashes, size)
        bounds = np.searchsorted(words.text, np.arange(part.last - part.first + 1))
        for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            n = end - begin
            if 0 < n < size:
                yield run_hashes(words.hashes[begin:end], n, seed=100 + n)
            else:
                yield np.unique(runs[begin : max(begin, end - size + 1)])


class Circulant:
    """The two permutations of the ring and the signatures they give."""

    def __init__(self, coordinates: int, seed: int = 11) -> None:
        rng = np.random.default_rng(seed)
        size = 1 << RING_BITS
        self.scatter = rng.permutation(size)
        ring = rng.permutation(size).astype(np.uint32)
        self.shifted = np.lib.stride_tricks.sliding_window_view(np.r_[ring, ring[:coordinates]], coordinates)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        places = self.scatter[(shingles >> U64(64 - RING_BITS)).astype(np.int64)]
        parts = [self.shifted[places[i : i + CHUNK]].min(axis=0) for i in range(0, len(places), CHUNK)]
        return np.minimum.reduce(parts)


def band_keys(signature: np.ndarray, bands: int) -> np.ndarray:
    rows = signature.reshape(bands, -1).astype(U64)
    keys = np.arange(1, bands + 1, dtype=U64)
    for j in range(rows.shape[1]):
        keys = mix(keys * U64(0x9E3779B97F4A7C15) + rows[:, j])
    return keys.view(np.int64)


def signatures(documents: DataFrame, shingle: int, bands: int = BANDS, band_rows: int = BAND_ROWS) -> DataFrame:
    """(doc_id, n_shingles, content, bands): set size, a digest of the set and the band keys; none for empty sets."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashing = Circulant(bands * band_rows)
        for batch in batches:
            sizes, contents, keys = [], [], []
            for shingles in shingle_sets(batch.column("text"), shingle):
                sizes.append(len(shingles))
                contents.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                keys.append(band_keys(hashing.signature(shingles), bands) if len(shingles) else None)
            columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(contents, pa.binary()), pa.array(keys, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "content", "bands"])

    return documents.select("doc_id", "text").mapInArrow(sign, "doc_id long, n_shingles long, content binary, bands array<long>")


def _sets(documents: DataFrame, ids: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, shingles) for the documents named in ``ids``."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.view(np.int64) for s in shingle_sets(batch.column("text"), shingle)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))], ["doc_id", "shingles"])

    rows = documents.select("doc_id", "text").join(broadcast_if_small(ids), "doc_id", "left_semi")
    return rows.mapInArrow(build, "doc_id long, shingles array<long>")


class Joined:
    """Documents of a group and which of them links have joined."""

    def __init__(self, group: pd.DataFrame) -> None:
        self.ids, self.keys = group["doc_id"].tolist(), np.stack(group["bands"].to_list())
        self.sets = [frozenset(s.tolist()) for s in group["shingles"]]
        self.parent = list(range(len(self.ids)))

    def root(self, i: int) -> int:
        parent = self.parent
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    def link(self, i: int, others: range, percent: int) -> None:
        """Hold document i against those of ``others`` that share a band with it and are not joined with it yet."""
        for j in (np.flatnonzero((self.keys[others.start : others.stop] == self.keys[i]).any(axis=1)) + others.start).tolist():
            a, b = self.root(i), self.root(j)
            if a != b:
                shared = len(self.sets[i] & self.sets[j])
                if 100 * shared >= percent * (len(self.sets[i]) + len(self.sets[j]) - shared):
                    self.parent[max(a, b)] = min(a, b)

    def links(self) -> list[tuple[int, int]]:
        """Each joined document with the smallest one that it is joined with."""
        smallest: dict[int, int] = {}
        for i, doc_id in enumerate(self.ids):
            smallest[self.root(i)] = min(doc_id, smallest.get(self.root(i), doc_id))
        return [(smallest[self.root(i)], doc_id) for i, doc_id in enumerate(self.ids) if smallest[self.root(i)] != doc_id]


def _link_groups(groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join the same documents as all links between members of a group that share a band.

    ``groups`` has (hub, doc_id), ``sets`` (doc_id, bands, shingles).  A large group is cut into blocks of about ``BLOCK``
    documents, and the hub belongs to every block, so that one pass joins nearly all copies.  Only documents that this leaves
    apart from the hub are then held against the other blocks.  Small groups share tasks.
    """
    sizes = stored(groups.groupBy("hub").agg(F.count("*").alias("size")), "near_groups")
    tasks = 1 + (sizes.agg(F.sum("size")).first()[0] or 0) // SMALL_GROUPS
    own = F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")
    dealt = groups.join(sizes, "hub").withColumn("blocks", F.ceil(F.col("size") / BLOCK).cast("int")).drop("size")
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    members = dealt.filter("doc_id <> hub").withColumn("block", own).unionByName(dealt.filter("doc_id = hub").withColumn("block", every))
    task = F.when(F.col("blocks") > 1, F.col("hub")).otherwise(-1 - F.pmod(F.xxhash64("hub"), F.lit(tasks)))

    def join_block(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for hub, group in rows.groupby("hub"):
            group = group.drop_duplicates("doc_id")
            group = group.iloc[np.argsort(group["doc_id"].to_numpy() != hub, kind="stable")]
            joined = Joined(group)
            for i in range(len(group)):
                joined.link(i, range(i + 1, len(group)), percent)
            found += [(a, b, None) for a, b in joined.links()]
            if group["blocks"].iloc[0] > 1:
                found += [(doc_id, doc_id, hub) for i, doc_id in enumerate(joined.ids) if joined.root(i) != joined.root(0)]
        return pd.DataFrame(found, columns=["a", "b", "apart_from"]).astype({"a": "int64", "b": "int64", "apart_from": "Int64"})

    schema = "a long, b long, apart_from long"
    found = stored(members.join(sets, "doc_id").groupBy(task.alias("task"), "block").applyInPandas(join_block, schema), "near_links")
    links = found.filter("apart_from is null").select("a", "b")
    apart = found.filter("apart_from is not null").select(F.col("apart_from").alias("hub"), F.col("a").alias("doc_id"))
    if apart.isEmpty():
        return links

    guests = apart.join(sizes, "hub").withColumn("blocks", F.ceil(F.col("size") / BLOCK).cast("int")).drop("size")
    guests = guests.withColumn("block", every).filter(F.col("block") != own).withColumn("guest", F.lit(True))
    hosts = members.join(apart.select("hub").distinct(), "hub", "left_semi").withColumn("guest", F.lit(False))
    left = apart.withColumn("apart", F.lit(True))
    both = hosts.unionByName(guests).join(left, ["hub", "doc_id"], "left").join(sets, "doc_id")

    def join_guests(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("doc_id")
        hub = rows["doc_id"].to_numpy() == rows["hub"].iloc[0]
        rows = rows.iloc[np.lexsort((~hub, rows["guest"]))]  # the hub, the block's own documents, guests
        joined, n_hosts = Joined(rows), int((~rows["guest"]).sum())
        for i in np.flatnonzero(rows["apart"].isna()).tolist():
            joined.parent[i] = 0  # joined with the hub before
        for i in range(n_hosts, len(rows)):
            joined.link(i, range(n_hosts), percent)
        return pd.DataFrame(joined.links(), columns=["a", "b"], dtype="int64")

    return links.unionByName(both.groupBy("hub", "block").applyInPandas(join_guests, "a long, b long"))


def near_duplicates(documents: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every document.

    ``component_id`` is the smallest doc_id reachable over links; documents without words, and
    rows without an id, are linked with nothing.  Repeated rows get equal results; rows that repeat an id with another
    text are linked by any of their texts.  Other columns are ignored.
    """
    signed = stored(signatures(documents, shingle), "near_signatures")
    filled = signed.filter(F.col("content").isNotNull() & F.col("doc_id").isNotNull())
    sized = F.col("n_shingles")
    distinct = filled.groupBy("content").agg(
        F.min("doc_id").alias("doc_id"), F.first(sized).alias("n"), F.min_by("bands", "doc_id").alias("bands")
    )
    rows = distinct.select("doc_id", "n", F.explode("bands").alias("band"))
    sizes = rows.groupBy("band").agg(F.count("*").alias("members")).filter("members > 1")
    met = stored(rows.join(sizes, "band"), "near_buckets")
    # The most central document, which meets the most others, is the likeliest to link with all.
    central = met.groupBy("doc_id").agg(F.sum("members").alias("central"))
    hubs = met.join(central, "doc_id").groupBy("band").agg(F.max(F.struct("central", (-F.col("doc_id")).alias("id"))).alias("top"))
    groups = met.join(hubs.select("band", (-F.col("top.id")).alias("hub")), "band").select("hub", "doc_id").distinct()
    groups = stored(groups, "near_members")
    met_ids = groups.select("doc_id").distinct()
    bands = distinct.select("doc_id", "bands").join(broadcast_if_small(met_ids), "doc_id", "left_semi")
    sets = stored(_sets(documents, met_ids, shingle).join(bands, "doc_id"), "near_sets")
    joined = components(stored(_link_groups(groups, sets, percent), "near_joins"))

    copies = distinct.select("content", F.col("doc_id").alias("node")).join(joined, "node", "left")
    copies = copies.select("content", F.coalesce("component_id", "node").alias("component"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return signed.join(copies, "content", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")
    )
