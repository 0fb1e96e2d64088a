"""Personal data in texts: e-mail and IP addresses, card and phone numbers, also disguised ones.

Plain identifiers are found in the text as it stands.  Disguised ones are found by two
transducers that rewrite the text and remember where every rewritten stretch came from: one
turns look-alike letters and digits into ASCII, the other turns spelled-out digits and forms
like ``name (at) host dot org`` into the characters they stand for.  What is detected in
the rewritten text is mapped back to positions in the original.  A disguised find that
touches a plain one of its kind is that one again and is left out.

Spelled digits are rewritten twice: first only in long runs, then wherever they stand, also next to
digits and dots.  A number word that merely follows an identifier would spoil it in the second text, so what the
first one shows counts before.

Positions count code points; ends are exclusive.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind: string, start: int, end: int, plain: boolean>>"

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
FOUR_PARTS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
DIGIT_GROUPS = re.compile(r"[0-9](?:[ -]?[0-9])++")
INTERNATIONAL = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Cyrillic and Greek letters that look like the Latin letters below them.
ALIKE = str.maketrans(
    "аеорсухіјѕԁԛАВЕКМНОРСТХΑΒΕΖΗΙΚΜΝΟΡΤΧον",
    "aeopcyxijsdqABEKMHOPCTXABEZHIKMNOPTXov",
)
ALIKE |= {0xFEE0 + c: chr(c) for c in range(0x21, 0x7F)}  # full-width forms
ALIKE |= {first + d: str(d) for first in (0x660, 0x6F0, 0x966, *range(0x1D7CE, 0x1D800, 10)) for d in range(10)}
MAY_BE_ALIKE = re.compile("[Α-ωА-ԛ٠-۹०-९！-～\U0001d7ce-\U0001d7ff]")

DIGIT_WORDS = {w: str(d) for d, w in enumerate("zero one two three four five six seven eight nine".split())}
_WORD = "(?:" + "|".join(DIGIT_WORDS) + ")"
_OPEN, _CLOSE = r"\s{0,3}[\[({<]\s{0,3}", r"\s{0,3}[\])}>]\s{0,3}"
_DOT = rf"(?:{_OPEN}(?:dot|\.){_CLOSE}|\s{{1,3}}dot\s{{1,3}})"
#: Without brackets, "at" and "dot" are common words; they make an address only before one of these endings.
_ENDING = "(?:com|org|net|edu|gov|info|biz|dev|app|io|co|me|eu|uk|de|fr|es|it|nl|ch|at|pl|us|ca|au|jp|cn|in|br|ru)"
DISGUISE = re.compile(
    rf"(?P<digits>\b(?:plus[\s,-]{{1,3}}(?=[0-9])|(?:plus[\s,-]{{1,3}})?{_WORD}(?:[\s,-]{{1,3}}{_WORD})*\b))"
    rf"|(?P<at>(?<=[a-z0-9])(?:{_OPEN}(?:at|@){_CLOSE}|\s{{1,3}}at\s{{1,3}}(?=(?:[a-z0-9-]{{1,63}}(?:{_DOT}|\.)){{1,4}}{_ENDING}\b))(?=[a-z0-9]))"
    rf"|(?P<dot>(?<=[a-z0-9]){_DOT}(?=[a-z0-9]))",
    re.IGNORECASE,
)
#: Found in every text that ``DISGUISE`` matches in, and much faster to look for.
HINT = re.compile(rf"[\s\[({{<](?:at|@|dot|\.)[\s\])}}>]|\b(?:{_WORD}\b|plus[\s,-]{{1,3}}[0-9])", re.IGNORECASE)
SPELLED = re.compile(rf"{_WORD}|plus", re.IGNORECASE)
LONG_RUN = 7


class Span(NamedTuple):
    start: int
    end: int
    kind: int


def passes_luhn(digits: str) -> bool:
    """Every second digit from the right is doubled; the digit sum must be divisible by ten."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """Identifiers in the text as written, in order; matches that fail their test are dropped."""
    found = []
    if "@" in text:
        free = 0  # an address starts after the one before it
        for host in HOST.finditer(text):
            start = host.start()
            while start > free and text[start - 1] in LOCAL_PART:
                start -= 1
            if start < host.start():
                found.append(Span(start, host.end(), 0))
                free = host.end()
    for match in FOUR_PARTS.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
            found.append(Span(match.start(), match.end(), 1))
    for match in DIGIT_GROUPS.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(Span(match.start(), match.end(), 2))
    if "+" in text:
        for match in INTERNATIONAL.finditer(text):
            if 9 <= sum("0" <= c <= "9" for c in match[0]) <= 15:
                found.append(Span(match.start(), match.end(), 3))
    return sorted(found, key=lambda s: (s.start, s.kind))


class Rewritten(NamedTuple):
    """A rewritten text; stretch i begins at ``at[i]`` and stands for source[i]."""

    text: str
    at: list[int]
    source: list[tuple[int, int, bool]]  # start, end, copied unchanged

    def origin(self, start: int, end: int) -> tuple[int, int]:
        first, last = bisect_right(self.at, start) - 1, bisect_right(self.at, end - 1) - 1
        begin, _, copied = self.source[first]
        begin += (start - self.at[first]) * copied
        stop_begin, stop, copied = self.source[last]
        return begin, stop_begin + end - self.at[last] if copied else stop


def _undo(clear: str, disguises: list[tuple[re.Match, list[re.Match]]]) -> Rewritten:
    """``clear`` with each disguise replaced: by the digits of its words, or else by the sign it stands for."""
    parts, at, source, done, size = [], [], [], 0, 0

    def add(part: str, start: int, end: int, copied: bool) -> None:
        nonlocal size
        if part:
            parts.append(part)
            at.append(size)
            source.append((start, end, copied))
            size += len(part)

    for match, words in disguises:
        add(clear[done : match.start()], done, match.start(), True)
        done = match.end()
        for word in words:
            add(DIGIT_WORDS.get(word[0].casefold(), "+"), word.start(), word.end(), False)
        if not words:
            add("@" if match["at"] else ".", match.start(), match.end(), False)
    add(clear[done:], done, len(clear), True)
    return Rewritten("".join(parts), at, source)


def rewrite(text: str) -> Iterator[Rewritten]:
    """The text with disguises undone, if it has any: with long runs of digit words, then with all of them."""
    clear = text.translate(ALIKE) if not text.isascii() and MAY_BE_ALIKE.search(text) else text
    disguises = []
    if HINT.search(clear):
        for match in DISGUISE.finditer(clear):
            disguises.append((match, [*SPELLED.finditer(clear, match.start(), match.end())] if match["digits"] else []))
    sure = [(m, words) for m, words in disguises if not words or sum(w[0].casefold() != "plus" for w in words) >= LONG_RUN]
    if clear != text or sure:
        yield _undo(clear, sure)
    if len(sure) < len(disguises):
        yield _undo(clear, disguises)


def private_spans(text: str | None) -> list[tuple[Span, bool]]:
    """All identifiers by start and kind, each with whether it stands there plainly."""
    text = text or ""
    found = [(span, True) for span in plain_spans(text)]
    for rewritten in rewrite(text):
        ends = {kind: [(s.end, s.start) for s, _ in found if s.kind == kind] for kind in range(len(KINDS))}
        for span in plain_spans(rewritten.text):
            start, end = rewritten.origin(span.start, span.end)
            after = bisect_right(ends[span.kind], (start, end))  # the first known one that ends behind the start
            if after == len(ends[span.kind]) or ends[span.kind][after][1] >= end:
                found.append((Span(start, end, span.kind), False))
        found.sort(key=lambda f: (f[0].start, f[0].kind))
    return found


def find_private_data(documents: DataFrame) -> DataFrame:
    """(doc_id, spans) for every document; null texts have no spans."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("plain", pa.bool_())]))
        for batch in batches:
            spans = [
                [{"kind": KINDS[s.kind], "start": s.start, "end": s.end, "plain": plain} for s, plain in private_spans(text.as_py())]
                for text in batch.column("text")
            ]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind)], ["doc_id", "spans"])

    return documents.select("doc_id", "text").mapInArrow(find, f"doc_id long, spans {SPANS}")


def redact(text: str | None) -> str | None:
    """The text with every identifier replaced by its kind in brackets; overlapping ones become one."""
    if text is None:
        return None
    parts, done = [], 0
    for span, _ in private_spans(text):
        if span.start >= done:
            parts += [text[done : span.start], f"[{KINDS[span.kind].upper()}]"]
        done = max(done, span.end)
    return "".join(parts) + text[done:]


def redact_private_data(documents: DataFrame) -> DataFrame:
    """``documents`` with identifiers in ``text`` replaced; all other columns stay."""

    def clean(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            yield pa.array([redact(t.as_py()) for t in column], pa.string())

    return documents.withColumn("text", F.arrow_udf(clean, "string")("text"))
