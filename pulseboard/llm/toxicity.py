"""Toxicity of whole texts, from a small recurrent network over words and their characters.

Each word enters the network as learned vectors of the word, its first and its last characters, and with how much
more often it, and the character strings inside it, occur in toxic than in clean labelled texts.  The network reads all overlapping windows of a text
in both directions, weighs their words by attention and scores each window; a text scores as its
worst window, so one insult in a long text counts.

The model is fitted in one task on at most ``TOXIC_ROWS`` and ``CLEAN_ROWS`` labelled texts, picked by a
hash of their ids among those with up to ``MAX_CHARS`` characters.  For the network's training,
word weights come from the other half of these texts, so it learns how far to trust them.

Texts are read in slices of ``SLICE_BYTES``, also while fitting, which goes over them three times: to count
words, to rank windows, and to take the inputs of the windows that the network learns from.  So a task
holds its texts, a slice's numbers and the tables, but no numbers for every word.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseboard.llm.recurrent import forward, sigmoid, train, with_vectors
from pulseboard.llm.words import BASE, BYTE_CODES, U64, lower_ascii, mix, powers, split_words, text_slices

TOXIC_ROWS, CLEAN_ROWS, MAX_CHARS = 2000, 5000, 50_000
SLICE_BYTES = 256 << 10  # a slice's hashes and indices take some 100 times as much
STEPS, STRIDE = 64, 48
GRAM = 5
TABLE_BITS = 20
AFFIX = 3  # first and last characters of a word that have a vector
VECTOR_BITS = 13
DOUBT = 4.0  # occurrences that a word needs before its weight is believed
CLEAN_WINDOWS = 12_000
TRAINING_STEPS = 350
BATCH = 256
INPUTS = 3


def _buckets(data: np.ndarray, offsets: np.ndarray) -> tuple:
    """Words, the vectors that each is made of, their table entries, and those of the character strings inside them with their number."""
    lower = lower_ascii(data)
    letters = (lower >= 97) & (lower <= 122) | (lower >= 128) | (lower >= 48) & (lower <= 57)
    lower = np.where(letters, lower, np.uint8(32))  # punctuation parts words
    words = split_words(lower, offsets)
    entries = (words.hashes >> U64(64 - TABLE_BITS)).astype(np.int64)
    sums = np.zeros(len(data) + 1, dtype=U64)
    np.cumsum(BYTE_CODES[lower] * powers(BASE, len(data)), out=sums[1:])
    counts = np.maximum(words.ends - words.starts - GRAM + 1, 0)
    word = np.repeat(np.arange(len(counts)), counts)
    at = words.starts[word] + np.arange(len(word)) - np.repeat(np.cumsum(counts) - counts, counts)
    shift = powers(pow(BASE, -1, 1 << 64), len(data) + 1)
    grams = (sums[at + GRAM] - sums[at]) * shift[at]
    short = np.minimum(words.ends - words.starts, AFFIX)
    affixes = [mix((sums[i + short] - sums[i]) * shift[i]) for i in (words.starts, words.ends - short)]
    parts = [(h >> U64(64 - VECTOR_BITS)).astype(np.int32) + (i << VECTOR_BITS) for i, h in enumerate([words.hashes, *affixes])]
    return words, np.stack(parts, axis=1), entries, (mix(grams) >> U64(64 - TABLE_BITS)).astype(np.int64), counts


def _count_texts(seen: np.ndarray, entries: np.ndarray, text: np.ndarray, group: np.ndarray) -> None:
    """Add to ``seen`` (groups, table entries) how many texts of each group have each entry."""
    pairs = np.unique(text.astype(np.int64) << TABLE_BITS | entries)
    np.add.at(seen, (group[pairs >> TABLE_BITS], pairs & ((1 << TABLE_BITS) - 1)), 1)


def _weights(clean: np.ndarray, toxic: np.ndarray, share: float) -> np.ndarray:
    """Log odds of each table entry for toxic texts, by the number of texts that have it."""
    share = np.clip(share, 1e-3, 1 - 1e-3)
    odds = np.log((toxic + DOUBT * share) / (clean + DOUBT * (1 - share))) - np.log(share / (1 - share))
    return odds.astype(np.float32)


def _inputs(entries: np.ndarray, grams: np.ndarray, counts: np.ndarray, tables: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """What the network reads for each word: its weight, and the highest and mean weight of its character strings."""
    out = np.zeros((len(entries), INPUTS), dtype=np.float32)
    out[:, 0] = tables[0][entries]
    some = np.flatnonzero(counts)
    if len(some):
        values, begins = tables[1][grams], (np.cumsum(counts) - counts)[some]
        out[some, 1] = np.maximum.reduceat(values, begins)
        out[some, 2] = np.add.reduceat(values, begins) / counts[some]
    return out


def _windows(text: np.ndarray, n_texts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, first word, words) of all overlapping windows; an empty text has one empty window."""
    begins = np.searchsorted(text, np.arange(n_texts + 1))
    sizes = np.diff(begins)
    n = np.maximum(1, -(-(sizes - (STEPS - STRIDE)) // STRIDE))
    owner = np.repeat(np.arange(n_texts), n)
    skip = (np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)) * STRIDE
    return owner, begins[owner] + skip, np.clip(sizes[owner] - skip, 0, STEPS)


def _stack(inputs: np.ndarray, first: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    step = np.arange(STEPS)[:, None]
    mask = (step < size).astype(np.float32)
    if not len(inputs):
        return np.zeros((STEPS, len(first), inputs.shape[1]), dtype=np.float32), mask
    return inputs[np.minimum(first + step, len(inputs) - 1)] * mask[:, :, None], mask


def fit(texts: pa.Array, labels: np.ndarray) -> dict:
    """Word and character tables and the network's weights."""
    half = np.arange(len(labels)) % 2
    group = half * 2 + labels
    seen = np.zeros((2, 4, 1 << TABLE_BITS), dtype=np.int32)
    for part in text_slices(texts, SLICE_BYTES):
        words, _, entries, grams, counts = _buckets(part.data, part.offsets)
        _count_texts(seen[0], entries, words.text, group[part.first : part.last])
        _count_texts(seen[1], grams, np.repeat(words.text, counts), group[part.first : part.last])

    def tables(*halves: int) -> tuple[np.ndarray, np.ndarray]:
        share = labels[np.isin(half, halves)].mean()
        clean, toxic = (sum(seen[:, 2 * h + label] for h in halves) for label in (0, 1))
        return _weights(clean[0], toxic[0], share), _weights(clean[1], toxic[1], share)

    other = tuple(np.concatenate(both) for both in zip(tables(1), tables(0)))  # each half reads the other's weights

    def windows() -> Iterator[tuple[np.ndarray, ...]]:
        """Slice by slice: inputs and parts of its words; text, first word and size of its windows."""
        for part in text_slices(texts, SLICE_BYTES):
            words, made_of, entries, grams, counts = _buckets(part.data, part.offsets)
            side = half[part.first + words.text] << TABLE_BITS
            inputs = _inputs(entries + side, grams + np.repeat(side, counts), counts, other)
            owner, first, size = _windows(words.text, part.last - part.first)
            yield inputs, made_of, part.first + owner, first, size

    # A toxic text's windows are unlabelled; the one with the most suspicious word stands for it.
    owners, tops = [], []
    for inputs, _, text, first, size in windows():
        owners.append(text)
        for i in range(0, len(text), 4096):
            x, _ = _stack(inputs, first[i : i + 4096], size[i : i + 4096])
            tops.append((x[:, :, 0] + x[:, :, 1]).max(axis=0))
    owner, worst = np.concatenate(owners), np.concatenate(tops)
    order = np.lexsort((-worst, owner))
    head = order[np.r_[True, owner[order][1:] != owner[order][:-1]]]
    toxic = head[labels[owner[head]] == 1]
    clean = np.flatnonzero(labels[owner] == 0)
    clean = clean[np.argsort(-worst[clean], kind="stable")]
    rng = np.random.default_rng(3)  # the most suspicious clean windows, and as many others
    clean = np.r_[clean[: CLEAN_WINDOWS // 2], rng.permutation(clean[CLEAN_WINDOWS // 2 :])[: CLEAN_WINDOWS // 2]]
    picked = np.r_[toxic, clean]
    answers = (labels[owner[picked]] == 1).astype(np.float32)
    epochs = -(-TRAINING_STEPS * BATCH // len(picked))
    x = np.zeros((STEPS, len(picked), INPUTS), dtype=np.float32)
    parts, mask = np.zeros(x.shape, dtype=np.int32), np.zeros(x.shape[:2], dtype=np.float32)
    begin = 0
    for inputs, made_of, _, first, size in windows():
        here = np.flatnonzero((picked >= begin) & (picked < begin + len(first)))
        at = picked[here] - begin
        x[:, here], mask[:, here] = _stack(inputs, first[at], size[at])
        parts[:, here], _ = _stack(made_of, first[at], size[at])
        begin += len(first)
    return {"tables": tables(0, 1), "network": train(x, parts, 3 << VECTOR_BITS, mask, answers, epochs, BATCH)}


def score_texts(texts: pa.Array, model: dict) -> np.ndarray:
    """The highest window score of each text."""
    scores = np.zeros(len(texts))
    for group in text_slices(texts):  # the network reads many texts at once; their words are worked out in smaller slices
        owners, inputs = [], []
        for part in text_slices(texts.slice(group.first, group.last - group.first), SLICE_BYTES):
            words, parts, *rest = _buckets(part.data, part.offsets)
            owners.append(part.first + words.text)
            inputs.append(with_vectors(_inputs(*rest, model["tables"]), parts, model["network"]))
        joined = np.concatenate(inputs)
        owner, first, size = _windows(np.concatenate(owners), group.last - group.first)
        for i in range(0, len(owner), 4096):
            x, mask = _stack(joined, first[i : i + 4096], size[i : i + 4096])
            np.maximum.at(scores, group.first + owner[i : i + 4096], sigmoid(forward(x, mask, model["network"])[0]))
    return scores


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    may_learn: Column | None = None,
    toxic_rows: int = TOXIC_ROWS,
    clean_rows: int = CLEAN_ROWS,
    max_chars: int = MAX_CHARS,
) -> dict | None:
    """Fit on at most ``toxic_rows`` and ``clean_rows`` of the documents that ``labels`` (doc_id, toxic) marks.

    ``may_learn`` is a condition on doc_id.  Documents longer than ``max_chars`` are not learnt from.  Without usable labels the
    model is None and all scores are 0.  A document marked both ways counts as toxic; of rows that repeat an id, one is used.
    """
    usable = labels.select("doc_id", "toxic").filter(F.col("toxic").isin(0, 1) & (F.lit(True) if may_learn is None else may_learn))
    sized = documents.select("doc_id", "text").filter(F.length("text").between(1, max_chars)).dropDuplicates(["doc_id"])
    able = sized.select("doc_id").join(usable.groupBy("doc_id").agg(F.max("toxic").alias("toxic")), "doc_id")
    order = F.xxhash64("doc_id")
    sample = able.filter("toxic = 1").orderBy(order, "doc_id").limit(toxic_rows).unionByName(
        able.filter("toxic = 0").orderBy(order, "doc_id").limit(clean_rows)
    )

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        given = [b for b in batches if len(b)]
        marks = np.concatenate([np.zeros(0, dtype=np.int64), *[b["toxic"].to_numpy(zero_copy_only=False).astype(np.int64) for b in given]])
        if len(set(marks.tolist())) == 2:
            order = pc.sort_indices(pa.chunked_array([b["doc_id"] for b in given]))
            texts = pa.chunked_array([b["text"] for b in given]).combine_chunks().take(order)
            given.clear()
            yield pa.record_batch({"model": pa.array([pickle.dumps(fit(texts, marks[order.to_numpy()]))], pa.binary())})

    rows = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").dropDuplicates(["doc_id"])
    found = rows.select("doc_id", "text", "toxic").repartition(1).mapInArrow(learn, "model binary").collect()
    return pickle.loads(found[0]["model"]) if found else None


def score_toxicity(documents: DataFrame, model: dict | None) -> DataFrame:
    """``documents`` with a last column ``toxicity`` from 0 to 1; null texts are scored as empty."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array(score_texts(column, shared.value) if shared.value else np.zeros(len(column)), pa.float64())

    return documents.select("*", F.arrow_udf(score, "double")("text").alias("toxicity"))
