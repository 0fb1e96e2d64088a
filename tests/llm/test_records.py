"""Conversations, web archives and vector clusters against plain Python, with odd and empty tables.

All rows are made up for the tests, faulty chat turns included.
"""

import base64
import hashlib
import heapq
import math
import random

import pytest
from pyspark.sql import functions as F

from pulseboard.llm.centroids import cluster_vectors
from pulseboard.llm.conversations import BLANK, DUPLICATE, SOUND, TRUNCATED, cheapest_edits, repair_conversations
from pulseboard.llm.warc import capture_history, capture_order, merge_runs, read_records, url_key, write_archives

# ---------------------------------------------------------------- conversations

TURNS = "conv_id long, turn long, role string, text string, cost string"  # the last column clashes with a result's name


def shortest_path(initials, faults):
    """Cheapest edits by uniform-cost search over (turn, last role), least text first among equal costs."""
    follows = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}
    heap, done = [(0, "", 0, "")], set()
    while True:
        cost, path, i, last = heapq.heappop(heap)
        if i == len(initials) and last in ("", "a"):
            return cost, path
        if (i, last) in done:
            continue
        done.add((i, last))
        new = "a" if last == "u" else "u"
        heapq.heappush(heap, (cost + 3, path + "I", i, new))
        if i < len(initials):
            heapq.heappush(heap, (cost + 4, path + "D", i + 1, last))
            if faults[i] in (SOUND, TRUNCATED):
                stays = cost + (3 if faults[i] == TRUNCATED else 0)
                heapq.heappush(heap, (stays + 3, path + "R", i + 1, new))
                if (last, initials[i]) in follows:
                    heapq.heappush(heap, (stays, path + "K", i + 1, initials[i]))


def test_cheapest_edits_match_uniform_cost_search():
    rng = random.Random(1)
    for _ in range(2000):
        n = rng.randrange(12)
        initials = "".join(rng.choices("sua t", [1, 4, 4, 1, 1], k=n))
        faults = bytes(rng.choices([SOUND, BLANK, DUPLICATE, TRUNCATED], [6, 1, 1, 2], k=n))
        assert cheapest_edits(initials, faults) == shortest_path(initials, faults)


def test_long_conversation_is_repaired():
    initials = "ua" * 1500 + "u" * 20 + "ua" * 1500
    assert cheapest_edits(initials, bytes(len(initials)))[0] == 10 * 3


def test_repaired_conversations(spark):
    rows = [
        (1, 0, "user", "Hello there."), (1, 1, "assistant", "Hi!"), (1, 3, "user", "And now?"), (1, 4, "assistant", "Cut off he"),
        (2, 0, "user", "One."), (2, 1, "user", "Two."), (2, 2, "assistant", " \n "), (2, 2, "user", "One."),
        (3, None, None, None), (3, None, "tool", "x."),
        (None, 5, "assistant", "Alone."),
        (4, 7, "system", "Rules."), (4, 9, "user", "Long. " * 50_000), (4, 8, "assistant", "Yes."),
    ]
    got = {r.conv_id: r for r in repair_conversations(spark.createDataFrame([(*r, "other") for r in rows], TURNS)).collect()}
    summary = {i: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for i, r in got.items()}
    assert summary[1] == (1, 0, 0, 1, 0, 3, "KKKK")
    # Equal numbers go by role, so the blank turn stands before the repeated one.
    assert summary[2] == (0, 1, 1, 0, 1, 11, "KRDD")
    assert summary[3] == (0, 1, 0, 0, 1, 8, "DD") and got[3].turns == []
    assert summary[None] == (0, 0, 0, 0, 0, 3, "IK")
    assert [tuple(t) for t in got[None].turns] == [("user", ""), ("assistant", "Alone.")]
    assert summary[4][-2:] == (6, "KIKKI") and len(got[4].turns[3].text) == 300_000
    assert repair_conversations(spark.createDataFrame([], TURNS)).count() == 0


# ---------------------------------------------------------------- web archives

PAGES = "page_id long, url string, html string, digest string, captured string"


def test_archives_round_trip(spark, scratch):
    rng = random.Random(4)
    shared = ["", None, "<p>same</p>", "é" * 100_000, "WARC/1.1\r\n\r\nContent-Length: 5\r\n\r\n"]  # a payload that looks like a record
    rows = [(i, f"http://site{i % 7}.example/{i % 11}\r\nX: y", rng.choice([*shared, f"page {i}"])) for i in rng.sample(range(-5, 1000), 200)]
    rows += [rows[0], (None, None, "<p>same</p>"), (None, None, None)]
    write_archives(spark.createDataFrame([(*r, "d", "c") for r in rows], PAGES).repartition(6), scratch, least_bytes=1, archive_bytes=20_000)
    got = capture_history(spark, scratch, range_captures=50).orderBy("position").collect()
    first = {}
    for i, _, html in rows:
        if i is not None and html:
            first[html] = min(i, first.get(html, i))
    want = []
    for i, _, html in rows:
        payload, source = (html or "").encode(), first.get(html) if i is not None else None
        again = source is not None and source != i
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        want.append((i, "revisit" if again else "response", len(payload), digest, source if again else None))
    assert sorted(map(str, want)) == sorted(str((r.page_id, r.record_type, r.payload_bytes, r.payload_digest, r.refers_to)) for r in got)
    order = [capture_order(tuple(r)[:9]) for r in got]
    assert order == sorted(order) and len({r.archive for r in got}) > 6


def test_empty_archive_and_broken_archive(spark, scratch):
    write_archives(spark.createDataFrame([], PAGES), scratch)
    assert capture_history(spark, scratch).count() == 0
    record = b"WARC/1.0\r\nwarc-type: response\r\ncontent-length: 30\r\n\r\nHTTP/1.1 200 OK\r\n\r\nshort"
    for broken in (record, record[:20]):
        with pytest.raises(ValueError, match="ends within the record at 0"):
            list(read_records("a.warc", broken))


def test_runs_are_merged_in_order():
    rng = random.Random(2)
    captures = [(rng.choice("abc"), str(rng.randrange(9)), rng.choice([None, *range(20)]), "response", 0, "", None, "f", i) for i in range(500)]
    for k in (1, 2, 3, 7, 40):
        runs = [sorted(captures[i::k], key=capture_order) for i in range(k)] + [[]]
        assert list(merge_runs(runs)) == sorted(captures, key=capture_order)
    assert list(merge_runs([])) == []


@pytest.mark.parametrize(
    "url, key",
    [("http://www.Example.ORG:80/A/?b=2&a=1#top", "org,example)/A?a=1&b=2"), ("https://u@m.example.org:8080", "org,example,m:8080)/"),
     ("not a url", "not a url"), ("http://[bad", "[bad)/"), (None, "")],
)
def test_url_keys(url, key):
    assert url_key(url) == key


# ---------------------------------------------------------------- clusters

VECTORS = "vec_id long, embedding array<float>, cluster string, v string"


def test_clusters_match_plain_python(spark):
    rng = random.Random(6)
    rows = [(i, [rng.gauss(3 * (i % 3), 1) for _ in range(4)]) for i in range(90)]
    rows += [rows[5], rows[5], (200, [0.5] * 4), (201, [0.5] * 4)]
    odd = [(300, None), (301, [1.0] * 3), (302, [1.0, None, 1.0, 1.0]), (303, [math.nan] * 4), (304, [math.inf] * 4), (305, [])]
    frame = spark.createDataFrame([(i, e, "c", "v") for i, e in rows + odd], VECTORS)
    got = cluster_vectors(frame.repartition(7), clusters=5, rounds=6, size=4, scale=64).collect()

    single = frame.filter("vec_id < 300").select("vec_id", "embedding").collect()  # components in single precision, as stored
    points = [(r.vec_id, [math.floor(64 * x) for x in r.embedding]) for r in single]
    centres = [p for _, p in sorted(points, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))[:5]]

    def nearest(p):
        return min((sum((a - b) ** 2 for a, b in zip(p, c)), k) for k, c in enumerate(centres))

    for _ in range(6):
        groups = [[] for _ in centres]
        for _, p in points:
            groups[nearest(p)[1]].append(p)
        centres = [[sum(c) // len(g) for c in zip(*g)] if g else centres[k] for k, g in enumerate(groups)]
    found = [(i, *nearest(p)) for i, p in points]
    total = sum(d for _, d, _ in found)
    want = [(i, k, d, sum(e for _, e, j in found if j == k), total, centres[k]) for i, d, k in found]
    assert sorted(want) == sorted((r.vec_id, r.cluster, r.distance, r.cluster_inertia, r.inertia, r.centroid) for r in got)


def test_fewer_vectors_than_clusters(spark):
    frame = spark.createDataFrame([(None, [1.0, 2.0], "c", "v"), (7, [3.0, 2.0], "c", "v")], VECTORS)
    assert {r.distance for r in cluster_vectors(frame, size=2).collect()} == {0}
    nothing = cluster_vectors(frame.filter(F.lit(False)), size=2)
    assert nothing.count() == 0 and nothing.dtypes == cluster_vectors(frame, size=2).dtypes
