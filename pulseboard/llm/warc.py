"""Write web pages as WARC archives, and index archives as capture histories in global order.

Writing: one record per page.  Of pages with equal payloads the one with the smallest id is stored whole as a
``response``; the others are ``revisit`` records that refer to it.  Spark's text writer makes the files: a record
is a row, and the empty line that ends a record is the line separator.

Indexing is an external merge.  Each archive gives one run of captures, sorted by URL key and
timestamp where it is read.  The captures are dealt into ranges of that order, so a popular host or page is
spread by time, and each range merges its pieces of all runs with a loser tree: a
tournament that keeps the loser of every match, so the next capture takes one match per level.
Ranges follow each other in order, and ``position`` grows over all of them.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.llm.storage import stored
from pulseboard.operators.sizing import broadcast_if_small
from pulseboard.sources.tables import use_utc

END = "\r\n\r\n"
ARCHIVE_BYTES = 16 << 20
RANGE_CAPTURES = 100_000
BASE32_HEX, BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE = "<urn:page:{}>"
URL = re.compile(r"(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\d*\.)?([^/?#:]*)(?::(?:80|443)(?!\d))?(:\d+)?([^?#]*)(?:\?([^#]*))?", re.I)
CAPTURE = [
    ("url_key", "string"),
    ("captured", "string"),
    ("page_id", "long"),
    ("record_type", "string"),
    ("payload_bytes", "long"),
    ("payload_digest", "string"),
    ("refers_to", "long"),
    ("archive", "string"),
    ("offset", "long"),
]
CAPTURE_SCHEMA = ", ".join(f"{name} {kind}" for name, kind in CAPTURE)


def payload_digest(payload: Column) -> Column:
    """Upper-case base32 of the SHA-1; every 10 hexadecimal digits are 8 of base 32."""
    digits = F.sha1(payload.cast("binary"))
    parts = [F.lpad(F.conv(F.substring(digits, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), BASE32_HEX, BASE32)


def _header(name: str, value) -> Column:
    """One header line, or nothing if the value is null; line ends within the value are percent-encoded."""
    value = F.replace(F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def _urn(page_id: Column) -> Column:
    before, after = PAGE.split("{}")
    return F.concat(F.lit(before), page_id.cast("string"), F.lit(after))


def write_archives(pages: DataFrame, path: str, captured: Column | None = None, least_bytes: int = 0, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write ``pages`` (``page_id, url, html``; other columns are ignored) as WARC files below ``path``.

    A missing html is an empty payload, a missing url has no target header.  Payloads of fewer than ``least_bytes`` are
    never revisits.  Rows that repeat a page id are stored alike; pages without an id are stored whole and
    never referred to.  ``captured`` is the time of capture, by default that of writing.  An
    archive holds about ``archive_bytes``, so that one can be read at once.
    """
    use_utc(pages.sparkSession)
    when = F.current_timestamp() if captured is None else captured
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), when.alias("captured"))
    rows = rows.withColumn("digest", payload_digest(F.col("html")))
    sizes = stored(rows.select("page_id", "digest", F.octet_length("html").alias("bytes")), "warc_payloads")
    first = sizes.filter(F.col("page_id").isNotNull() & (F.col("bytes") >= least_bytes)).groupBy("digest")
    first = first.agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("_last")).filter("refers_to < _last")
    # Only ids and digests are joined by payload; the pages themselves are not gathered by payload.
    again = sizes.select("page_id", "digest").join(broadcast_if_small(first.drop("_last")), "digest").filter("page_id > refers_to").distinct()
    rows = rows.join(broadcast_if_small(again), ["page_id", "digest"], "left")

    length = F.octet_length("html").cast("string")
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), length, F.lit(END))
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("html")))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", F.coalesce(_urn(F.col("page_id")), F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">")))),
        _header("WARC-Date", F.date_format("captured", "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        _header("WARC-Refers-To", _urn(F.col("refers_to"))),
        _header("WARC-Profile", F.when(revisit, PROFILE)),
        _header("Content-Type", F.lit("application/http; msgtype=response")),
        _header("Content-Length", F.octet_length(block)),
        F.lit("\r\n"),
        block,
    )
    mean = sizes.agg(F.avg("bytes")).first()[0] or 0
    per_file = max(1, int(archive_bytes / (mean + 1000)))
    rows.select(record.alias("value")).write.option("lineSep", END).option("maxRecordsPerFile", per_file).text(path)


def url_key(url: str | None) -> str:
    """A key that sorts a site's pages together: reversed host, path and sorted arguments, e.g. ``org,example)/a?b=1``."""
    found = URL.match(url or "")
    if not found:
        return url or ""
    host, port, path, arguments = found.groups()
    key = ",".join(reversed(host.lower().split("."))) + (port or "") + ")" + (path.rstrip("/") or "/")
    return key + ("?" + "&".join(sorted(arguments.split("&"))) if arguments else "")


def _headers(text: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in text.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def _page_id(urn: str | None) -> int | None:
    before, after = PAGE.split("{}")
    number = (urn or "").removeprefix(before).removesuffix(after)
    return int(number) if re.fullmatch(r"-?\d{1,19}", number) else None


def read_records(archive: str, content: bytes) -> Iterator[tuple]:
    """The captures (responses and revisits) in one archive, in stored order; sizes and digests are those of the full payload."""
    at, end = 0, END.encode()
    while at < len(content):
        stop = content.find(end, at)
        headers = _headers(content[at : max(stop, at)])
        begin = stop + len(end)
        close = begin + int(headers.get("content-length", len(content)))
        if stop < 0 or close > len(content):
            raise ValueError(f"{archive} ends within the record at {at}")
        kind = headers.get("warc-type")
        if kind in ("response", "revisit"):
            http_end = content.find(end, begin, close)
            payload = memoryview(content)[http_end + len(end) : close]
            size, digest = len(payload), headers.get("warc-payload-digest", "").removeprefix("sha1:")
            if kind == "revisit":
                size = int(_headers(content[begin:http_end]).get("content-length", 0))
            else:
                digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
            page_id, refers_to = (_page_id(headers.get(name)) for name in ("warc-record-id", "warc-refers-to"))
            yield url_key(headers.get("warc-target-uri")), headers.get("warc-date", ""), page_id, kind, size, digest, refers_to, archive, at
        at = close + len(end)


def capture_order(capture: tuple) -> tuple:
    """URL key, timestamp, page (those without an id first), then place in the archives."""
    key, captured, page_id, *_, archive, offset = capture
    return key, captured, page_id is not None, page_id or 0, archive, offset


def merge_runs(runs: Iterable[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree."""
    runs = [run for run in runs if run]
    k, places = len(runs), [0] * len(runs)
    heads = [(0, capture_order(run[0]), i) for i, run in enumerate(runs)]  # a run that is used up sorts last, as (1,)
    losers = [-1] * k  # -1 beats all while the tree is being filled

    def play(run: int) -> None:
        match = (run + k) // 2
        while match:
            other = losers[match]
            if run >= 0 and (other < 0 or heads[other] < heads[run]):
                run, losers[match] = other, run
            match //= 2
        losers[0] = run

    for i in reversed(range(k)):
        play(i)
    for _ in range(sum(map(len, runs))):
        run = losers[0]
        yield runs[run][places[run]]
        places[run] += 1
        left = places[run] < len(runs[run])
        heads[run] = (0, capture_order(runs[run][places[run]]), run) if left else (1,)
        play(run)


def _batch(captures: list[tuple]) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "long": pa.int64()}
    columns = zip(*captures) if captures else [()] * len(CAPTURE)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, CAPTURE)], [name for name, _ in CAPTURE])


def capture_history(spark: SparkSession, path: str, range_captures: int = RANGE_CAPTURES) -> DataFrame:
    """Every capture in the archives below ``path``; ``position`` grows with URL key and timestamp.

    Reads WARC files by any writer; ids are found for pages written by :func:`write_archives`.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, content in zip(batch.column("path"), batch.column("content")):
                yield _batch(sorted(read_records(archive.as_py(), content.as_py()), key=capture_order))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: dict[str, list[tuple]] = {}
        for batch in batches:
            for capture in zip(*[c.to_pylist() for c in batch.columns]):
                runs.setdefault(capture[7], []).append(capture)
        for run in runs.values():
            run.sort(key=capture_order)  # arrives in order but for repeated fetches; sorting it then only looks through it
        merged: list[tuple] = []
        for capture in merge_runs(runs.values()):
            merged.append(capture)
            if len(merged) == 10_000:
                yield _batch(merged)
                merged = []
        yield _batch(merged)

    archives = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    runs = stored(archives.select("path", "content").mapInArrow(read, CAPTURE_SCHEMA), "warc_runs")
    ranges = 1 + runs.count() // range_captures
    dealt = runs.repartitionByRange(ranges, "url_key", "captured", "page_id", "archive", "offset")
    return dealt.mapInArrow(merge, CAPTURE_SCHEMA).withColumn("position", F.monotonically_increasing_id())
