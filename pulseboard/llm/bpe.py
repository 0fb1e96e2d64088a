"""Byte-pair encoding of whole texts, computing shared word prefixes once.

Texts are split into words as the vocabulary's pre-tokeniser does; no token crosses a word.
A task gathers the distinct words of a stretch of text, sorts them and walks them as
a trie in depth-first order: consecutive words share the path of their common prefix,
and each node on the path keeps the last token of its prefix's encoding.  That token
suffices: a prefix's encoding is the encoding of what stands before its last token,
followed by it, and of all tokens that end a prefix exactly one fits the token before
it (their two texts together encode to just these two).

The vocabulary is a ``tokenizers`` JSON file with an end-of-word suffix.  Its text is
broadcast (a few megabytes), so executors need no copy of the file.  Normalising and
splitting odd words is left to that library; the merges are applied here.
"""

from __future__ import annotations

import ctypes
import gc
import json
import os
import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from struct import pack
from threading import Timer

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

HELD_WORDS = 300_000
IDLE_SECONDS = 3
SLICE_CHARS = 1 << 20
NEVER = 1 << 40
LONG_WORD = 100
#: How the vocabulary's pre-tokeniser splits texts, in general and where all letters are ASCII.
PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
ASCII_PARTS = re.compile(r"[a-z]+|'s|'t|'re|'ve|'m|'ll|'d|[0-9]|[^\sa-z0-9]+")
#: Special tokens, and what normalisation may change beyond case: all but printable characters below U+0250 and white space.
ODD = re.compile("<\\||[^ -~\t-\r\u00a1-\u00ac\u00ae-\u012f\u0131-\u024f]")
#: Byte-level vocabularies spell bytes that don't print as characters from U+0100 on.
PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
SPELLING = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in PRINTED)}


def vocabulary_path(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


def share_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


class WordEncoder:
    """Token ids of white-space separated words.

    ``known`` has the ids of words in lower case; words from odd lines, which the library has spelled out already, are kept
    as bytes, and special tokens as their ids.  After each ``HELD_WORDS`` new words the table is set
    aside, and the one set aside before is dropped, so frequent words stay and memory is bounded.
    """

    def __init__(self, vocabulary: str) -> None:
        spec = json.loads(vocabulary)
        model = spec["model"]
        self.end: str = model["end_of_word_suffix"]
        self.ids: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        merges = [(self.ids[a], self.ids[b], self.ids[a + b]) for a, b in pairs]
        self.merges = {(a, b): rank for rank, (a, b, _) in enumerate(merges)}
        self.made = {new: (rank, (a, b)) for rank, (a, b, new) in reversed([*enumerate(merges)])}
        self.texts = {i: t for t, i in self.ids.items()} | {i: t for t, i in self.special.items()}
        self.pieces = [self.texts.get(i, "").encode() for i in range(max(self.texts) + 1)]
        self.inner = {t: i for t, i in self.ids.items() if not t.endswith(self.end)}
        self.final = {t.removesuffix(self.end): i for t, i in self.ids.items() if t.endswith(self.end)}
        self.library = Tokenizer.from_str(vocabulary)
        #: What tokens inside and at the end of a word end in: the token that this is, or -1.
        self.tails = [{t[i:]: tokens.get(t[i:], -1) for t in tokens for i in range(len(t))} for tokens in (self.inner, self.final)]
        self.left_edges: dict[int, list[tuple[int, int]]] = {}
        self.right_edges: dict[int, list[tuple[int, int]]] = {}
        self.fits: dict[int, bool] = {}
        self.special_ids: dict[str | bytes | int, bytes] = {i: pack("<I", i) for i in self.special.values()}
        self.known = dict(self.special_ids)
        self.aside: dict[str | bytes | int, bytes] = {}

    def _spine(self, token: int, side: int) -> list[tuple[int, int]]:
        """The tokens along one edge of this token's merge tree, first merged first, each with the rank of its next merge."""
        out, rank = [], NEVER
        while True:
            out.append((token, rank))
            if token not in self.made:
                return out[::-1]
            rank, parts = self.made[token]
            token = parts[side]

    def _fit(self, left: int, right: int) -> bool:
        """Whether the two tokens' joint text encodes to just these two.

        While each side merges within itself, the two tokens at the border change; a
        merge across the border wins if it ranks before both sides' next one.  On equal
        rank the leftmost merge comes first.
        """
        ends, starts = self.right_edges.get(left), self.left_edges.get(right)
        if ends is None:
            ends = self.right_edges[left] = self._spine(left, 1)
        if starts is None:
            starts = self.left_edges[right] = self._spine(right, 0)
        i = j = 0
        while True:
            (a, a_next), (b, b_next) = ends[i], starts[j]
            across = self.merges.get((a, b), NEVER)
            if across < a_next and across <= b_next and across != NEVER:
                return False
            if a_next == b_next == NEVER:
                return True
            if a_next <= b_next:
                i += 1
            else:
                j += 1

    def _last_token(self, word: str, stop: int, path: list[tuple[int, int] | None], final: bool = False) -> tuple[int, int]:
        """The last token of this prefix's encoding and where it starts; ``path`` has those of shorter prefixes, once needed."""
        ends, fits = self.tails[final], self.fits
        found = []
        for start in range(stop - 1, -1, -1):
            token = ends.get(word[start:stop])
            if token is None:
                break
            if token >= 0:
                found.append((token, start))
        for state in reversed(found):  # from the longest that may end here; exactly one fits
            token, start = state
            if start == 0:
                return state
            left = path[start]
            if left is None:
                left = path[start] = self._last_token(word, start, path)
            pair = left[0] << 20 | token
            fit = fits.get(pair)
            if fit is None:
                fit = fits[pair] = self._fit(left[0], token)
            if fit:
                return state
        raise ValueError(f"the vocabulary has no token for the end of {word[:stop]!r}")

    def _encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """Walk the trie of these words in depth-first order and return their ids."""
        final, known = self.final, {}
        path: list[tuple[int, int] | None] = [None]  # a node for each prefix of the current word
        before = ""
        for word in sorted(words):
            whole = final.get(word)
            if whole is not None:
                known[word] = pack("<I", whole)
                continue
            same, size = 0, len(word)
            most = min(size, len(path)) - 1
            while same < most and word[same] == before[same]:
                same += 1
            del path[same + 1 :]
            path += [None] * (size - len(path))
            if size > LONG_WORD:  # from the left, so that no prefix waits for a long chain of others
                for stop in range(1, size):
                    path[stop] = path[stop] or self._last_token(word, stop, path)
            token, start = self._last_token(word, size, path, final=True)
            out = [token]
            while start:
                token, start = path[start]
                out.append(token)
            known[word] = pack(f"<{len(out)}I", *out[::-1])
            before = word
        return known

    def _split(self, text: str) -> list[str | bytes | int]:
        """The words of a text."""
        if ODD.search(text) is None:
            return (ASCII_PARTS if text.isascii() else PARTS).findall(text.lower())
        out: list[str | bytes | int] = []
        for line in text.split("\n"):
            if ODD.search(line) is None:
                out += PARTS.findall(line.lower())
                continue
            for part in self.split_special.split(line) if self.split_special else [line]:
                if part in self.special:
                    out.append(self.special[part])
                elif part:
                    clean = self.library.normalizer.normalize_str(part) if self.library.normalizer else part
                    out += [p.encode() for p, _ in self.library.pre_tokenizer.pre_tokenize_str(clean)]
        return out

    def learn(self, words: set[str | bytes | int]) -> dict[str | bytes | int, bytes]:
        """Encode those of these words that are new; return the table of ids by word, which has them all."""
        if len(self.known) > HELD_WORDS:
            self.aside, self.known = self.known, dict(self.special_ids)
        words = words.difference(self.known)
        self.known |= {w: self.aside[w] for w in words if w in self.aside}
        fresh = {
            w: w.decode() if isinstance(w, bytes) else w if w.isascii() else w.encode().decode("latin-1").translate(SPELLING)
            for w in words.difference(self.known)
        }
        ids = self._encode_words(set(fresh.values()))
        self.known.update((w, ids[spelled]) for w, spelled in fresh.items())
        return self.known

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Each text's ids as little-endian 32-bit integers; null texts are empty."""
        batch: list[str] = []
        size = 0
        for text in texts.to_pylist():
            batch.append(text or "")
            size += len(batch[-1])
            if size > SLICE_CHARS:
                yield from self._encode_batch(batch)
                batch, size = [], 0
        yield from self._encode_batch(batch)

    def _encode_batch(self, batch: list[str]) -> list[bytes]:
        collects = gc.isenabled()
        gc.disable()  # many small lists and no cycles: looking for garbage takes a seventh of the time
        try:
            split = [self._split(text) for text in batch]
            ids = self.learn(set().union(*split)).__getitem__
            return [b"".join(map(ids, words)) for words in split]
        finally:
            if collects:
                gc.enable()

    def decode(self, ids: bytes) -> bytes:
        """The tokens' texts joined by spaces, special tokens included, as UTF-8."""
        return b" ".join(map(self.pieces.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


_encoders: dict[int, WordEncoder] = {}
_idle: list[Timer] = []


def _release() -> None:
    _encoders.clear()
    gc.collect()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc keeps freed memory unless told otherwise
    if trim:
        trim(0)


@contextmanager
def encoder(vocabulary: Broadcast) -> Iterator[WordEncoder]:
    """This Python worker's encoder for a broadcast vocabulary.

    Tasks that follow each other use its words again.  Spark keeps workers for other jobs, so one that has not encoded
    anything for ``IDLE_SECONDS`` gives the memory back.
    """
    while _idle:
        _idle.pop().cancel()
    text = vocabulary.value
    key = hash(text)
    words = _encoders.get(key)
    if words is None:
        _encoders.clear()
        words = _encoders[key] = WordEncoder(text)
    try:
        yield words
    finally:
        timer = Timer(IDLE_SECONDS, _release)
        timer.daemon = True
        _idle.append(timer)
        timer.start()


def encode_texts(documents: DataFrame, path: str) -> DataFrame:
    """(doc_id, ids, decoded): each whole text's token ids, four little-endian bytes each, and their decoded text."""
    vocabulary = share_vocabulary(documents.sparkSession, path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with encoder(vocabulary) as words:
            for batch in batches:
                for first in range(0, len(batch), 500):
                    rows = batch.slice(first, 500)
                    ids = list(words.encode(rows.column("text")))
                    decoded = pa.array(map(words.decode, ids), pa.binary()).cast(pa.string())
                    yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(ids, pa.binary()), decoded], ["doc_id", "ids", "decoded"])

    return documents.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids binary, decoded string")
