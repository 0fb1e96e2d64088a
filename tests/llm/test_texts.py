"""Text operators against brute force on small made-up texts, with nulls, repeats and empty tables."""

import os
import random
import re
import time
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from pulseboard.llm import bpe, near_dedup
from pulseboard.llm.bpe import WordEncoder, encode_texts, vocabulary_path
from pulseboard.llm.line_dedup import drop_repeated_lines
from pulseboard.llm.near_dedup import near_duplicates
from pulseboard.llm.packing import fill_window, pack_documents, pack_lengths
from pulseboard.llm.passage_dedup import drop_repeated_passages
from pulseboard.llm.private_data import KINDS, find_private_data, private_spans, redact
from pulseboard.llm.suffix_dedup import drop_repeated_strings, stretches_by_anchor

SCHEMA = "doc_id long, text string, n_removed string"  # the last column clashes with a result's name


def made_up_texts(seed: int = 1) -> list[tuple[int, str | None, str]]:
    """Random words with copies, near copies, shared passages and odd rows; all made up for the test."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randrange(1, 5)))
    passage = " ".join(word() for _ in range(30))
    texts: list[str | None] = []
    for i in range(60):
        words = [word() for _ in range(rng.randrange(20, 120))]
        if i % 4 == 0:
            words[5:5] = passage.split()
        texts.append(" ".join(words).replace(" a ", "\n"))
        if i % 5 == 0:
            changed = texts[-1].split(" ")
            changed[3] = "changed"
            texts += [texts[-1], " ".join(changed)]
    texts += [None, "", " \n\t ", "one", "ONE", "one", "For " * 300, "x" * 3000, passage]
    return [(3 * i, t, "kept") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return made_up_texts()


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows + rows[:3], SCHEMA).repartition(5)  # three repeated rows


def test_repeated_passages_match_brute_force(documents, rows):
    texts = {i: (t or "").encode().split() for i, t, _ in rows}
    first: dict[tuple, int] = {}
    for i, words in texts.items():
        for k in range(len(words) - 12):
            first.setdefault(tuple(words[k : k + 13]), i)
    got = {r.doc_id: r for r in drop_repeated_passages(documents).collect()}
    for i, words in texts.items():
        gone = {j for k in range(len(words) - 12) if first[tuple(words[k : k + 13])] < i for j in range(k, k + 13)}
        kept = b" ".join(w for j, w in enumerate(words) if j not in gone).decode()
        assert (got[i].n_words, got[i].n_removed, got[i].kept_text) == (len(words), len(gone), kept)


@pytest.mark.parametrize("crowd", [1, 4000])
def test_repeated_strings_match_brute_force(spark, rows, crowd):
    size = 50
    texts = {i: (t or "").encode() for i, t, _ in rows}
    seen = Counter(t[k : k + size] for t in texts.values() for k in range(len(t) - size + 1))
    got = {r.doc_id: r for r in drop_repeated_strings(spark.createDataFrame(rows, SCHEMA), size, crowd).collect()}
    for i, text in texts.items():
        gone = np.zeros(len(text) + 2, dtype=bool)
        for k in range(len(text) - size + 1):
            if seen[text[k : k + size]] > 1:
                gone[k + 1 : k + 1 + size] = True
        kept = bytes(b for b, g in zip(text, gone[1:]) if not g)
        assert (got[i].n_bytes, bytes(got[i].kept)) == (len(text), kept)
        assert got[i].n_spans == (gone[1:] & ~gone[:-1]).sum()


@pytest.mark.parametrize("shared", [30, 48])
def test_a_common_notice_does_not_fill_one_group(spark, shared):
    rng = random.Random(3)
    other = lambda: "".join(rng.choice("abcdefgh") for _ in range(80))
    notice = "".join(rng.choice("NOTICE") for _ in range(shared))  # shorter than the strings compared
    texts = spark.createDataFrame([(i, other() + notice + other(), "") for i in range(400)], SCHEMA).repartition(2)
    sent = stretches_by_anchor(texts, 50, crowd=20).filter("stretch is not null")
    assert all(r["count"] <= 20 for r in sent.groupBy("key").count().collect())


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_match_all_pairs(documents, rows, size):
    sets = {}
    for i, text, _ in rows:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} - {()}
    component = {i: i for i in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 80 * max(1, len(sets[a] | sets[b]))]
    while changed:
        changed = False
        for a, b in links:
            low = min(component[a], component[b])
            changed |= component[a] != low or component[b] != low
            component[a] = component[b] = low
    got = {r.doc_id: r for r in near_duplicates(documents, size).collect()}
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {
        i: (len(s), component[i], component[i] == i) for i, s in sets.items()
    }


def test_near_duplicates_beyond_one_block(spark, monkeypatch):
    """Chains of changes: most members of a group are like each other in steps, but not like the hub."""
    monkeypatch.setattr(near_dedup, "BLOCK", 8)
    rng = random.Random(9)
    texts = []
    for chain in range(3):
        words = [f"c{chain}w{i}" for i in range(60)]
        for step in range(40):
            texts.append(" ".join(words))
            words[rng.randrange(60)] = f"new{chain}x{step}"
    sets = [{tuple(t.split()[k : k + 2]) for k in range(59)} for t in texts]
    component = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                if component[a] != component[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    got = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 2).orderBy("doc_id").collect()
    assert [r.component_id for r in got] == component


def test_later_runs_of_lines_go_and_the_first_stays(spark):
    texts = [
        (1, "a\nb\n\nc\nd", ""),
        (2, "x\na\nb\nc\ny", ""),  # a run of three
        (3, "a\nb\nz", ""),  # only two lines in common
        (4, "q\nq\nq\nq\nq\nq", ""),  # the second half repeats the first
        (5, None, ""),
        (6, "", ""),
        (None, "a\nb\nc", ""),
        (7, " b \nc\nd", ""),
    ]
    got = {r.row.doc_id: (r.text, r.n_lines, r.n_removed) for r in drop_repeated_lines(spark.createDataFrame(texts, SCHEMA)).collect()}
    assert got == {
        1: ("a\nb\n\nc\nd", 5, 0),
        2: ("x\ny", 5, 3),
        3: ("a\nb\nz", 3, 0),
        4: ("q\nq\nq", 6, 3),
        5: (None, 0, 0),
        6: ("", 1, 0),
        None: ("a\nb\nc", 3, 0),
        7: ("", 3, 3),
    }


def test_long_lines_are_runs_by_their_words(spark):
    long, half = " ".join(f"w{i}" for i in range(50)), " ".join(f"h{i}" for i in range(30))
    texts = [
        (1, f"{long}\nshort\n{half}\n\n{half} too", ""),
        (2, long, ""),  # one line is all there is
        (3, f"new\n{long}\nshort\nend", ""),  # the short line belongs to the run
        (4, f"{half}\n{half} too\nend", ""),  # two lines make up the words
        (5, f"{half}\nshort", ""),  # too few words
        (6, f"fresh {long}\nfresh {long}", ""),  # the second repeats the first
    ]
    got = {r.row.doc_id: r.text for r in drop_repeated_lines(spark.createDataFrame(texts, SCHEMA)).collect()}
    assert got == {1: texts[0][1], 2: "", 3: "new\nend", 4: "end", 5: texts[4][1], 6: f"fresh {long}"}


def test_line_dedup_has_no_python_in_its_plan(documents):
    plan = drop_repeated_lines(documents)._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow", plan)


def test_encoding_equals_the_library(spark, rows):
    path = vocabulary_path()
    library = Tokenizer.from_file(path)
    rng = random.Random(2)
    odd = "aAbéßÉİΣσς’'sStTlLdD 09٣½²́\x1c\x00\t\n.,!<|>ﬁ日😀"
    texts = [t or "" for _, t, _ in rows] + ["x<|endoftext|>y <|startoftext|>", "I'll we're 'S", "́"]
    texts += ["".join(rng.choice(odd) for _ in range(rng.randrange(1, 30))) for _ in range(2000)]
    got = encode_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path).collect()
    assert len(got) == len(texts)
    for row in got:
        ids = library.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert np.frombuffer(bytes(row.ids), dtype="<u4").tolist() == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_null_text_encodes_to_nothing():
    encoder = WordEncoder(Path(vocabulary_path()).read_text(encoding="utf-8"))
    assert list(encoder.encode(pa.array([None, ""], pa.string()))) == [b"", b""]


def test_window_is_filled_as_well_as_any_choice_could():
    rng = random.Random(4)
    for _ in range(100):
        counts = {rng.randrange(1, 30): rng.randrange(1, 4) for _ in range(4)}
        capacity = rng.randrange(1, 60)
        items = [n for n, c in counts.items() for _ in range(c)]
        sums = {0}
        for n in items:
            sums |= {s + n for s in sums}
        chosen = fill_window(counts, capacity)
        assert all(c <= counts[n] for n, c in chosen.items())
        assert sum(n * c for n, c in chosen.items()) == max(s for s in sums if s <= capacity)


def test_every_length_is_packed_once():
    lengths = np.random.default_rng(1).integers(1, 65, 3000)
    bins = pack_lengths(lengths, 64)
    assert sorted(i for b in bins for i in b) == list(range(3000))
    assert max(lengths[b].sum() for b in bins) <= 64
    assert len(bins) <= lengths.sum() / 64 * 1.02


def test_packed_pieces_tile_documents_and_sequences(spark, rows):
    got = pack_documents(spark.createDataFrame(rows, SCHEMA), vocabulary_path(), window=64, group=20).toPandas()
    library = Tokenizer.from_file(vocabulary_path())
    tokens = {i: [*library.encode(t or "", add_special_tokens=False).ids, 1] for i, t, _ in rows}
    for piece in got.itertuples():
        ids = tokens[piece.doc_id]
        part = np.array(ids[piece.start : piece.start + piece.length], dtype="<u4").tobytes()
        assert (piece.doc_tokens, piece.ids_crc32) == (len(ids), zlib.crc32(part))
    for _, pieces in got.sort_values("start").groupby("doc_id"):
        assert (pieces["start"] == pieces["length"].cumsum() - pieces["length"]).all()
        assert pieces["length"].sum() == pieces["doc_tokens"].iloc[0]
    for _, pieces in got.sort_values("offset").groupby("sequence_id"):
        assert (pieces["offset"] == pieces["length"].cumsum() - pieces["length"]).all()
        assert pieces["length"].sum() <= 64
    assert got["doc_id"].nunique() == len(rows)


#: Identifiers made up for the test.
FINDS = [
    ("mail a.b@x.co.uk now", [("email", "a.b@x.co.uk", True)]),
    ("1.2.3.4 and 999.1.1.1 and 1.2.3", [("ip", "1.2.3.4", True)]),
    ("card 4111 1111 1111 1111, not 4111 1111 1111 1112", [("card", "4111 1111 1111 1111", True)]),
    ("call +49 (0)30 1234567.", [("phone", "+49 (0)30 1234567", True)]),
    ("é john (at) example dot com", [("email", "john (at) example dot com", False)]),
    ("jane at example.com", [("email", "jane at example.com", False)]),
    ("jane {at} example.com", [("email", "jane {at} example.com", False)]),
    ("jane ( at ) example.com", [("email", "jane ( at ) example.com", False)]),
    ("jane (@) example.com", [("email", "jane (@) example.com", False)]),
    ("plus four nine one seven two three four five six seven", [("phone", "plus four nine one seven two three four five six seven", False)]),
    ("at one nine two dot one six eight dot one dot one now", [("ip", "one nine two dot one six eight dot one dot one", False)]),
    ("192 dot one six eight.1 (dot) one", [("ip", "192 dot one six eight.1 (dot) one", False)]),
    ("+1 415 555 one two three four", [("phone", "+1 415 555 one two three four", False)]),
    ("plus 1 415 555 1234", [("phone", "plus 1 415 555 1234", False)]),
    ("4111 1111 one one one one 1111", [("card", "4111 1111 one one one one 1111", False)]),
    ("４１１１１１１１１１１１１１１１ one day", [("card", "４１１１１１１１１１１１１１１１", False)]),
    ("one of 12 cats, two dot points and 3 plus 4", []),
    ("４１１１１１１１１１１１１１１１", [("card", "４１１１１１１１１１１１１１１１", False)]),
    ("the cat sat at the dot end of one line", []),
    ("a@b@c.de", [("email", "b@c.de", True)]),
    ("", []),
    (None, []),
]


@pytest.mark.parametrize("text, expected", FINDS)
def test_private_spans(text, expected):
    assert [(KINDS[s.kind], text[s.start : s.end], plain) for s, plain in private_spans(text)] == expected


def test_private_data_frame_and_redaction(spark):
    got = {r.doc_id: r.spans for r in find_private_data(spark.createDataFrame([(i, t, "") for i, (t, _) in enumerate(FINDS)], SCHEMA)).collect()}
    assert [len(got[i]) for i in range(len(FINDS))] == [len(e) for _, e in FINDS]
    assert redact("mail a.b@x.co.uk now") == "mail [EMAIL] now"
    assert redact(None) is None


def test_empty_tables_give_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert os.environ["TOKENIZER_DIR"]
    for result in (
        drop_repeated_passages(empty), drop_repeated_strings(empty), near_duplicates(empty), drop_repeated_lines(empty),
        find_private_data(empty), pack_documents(empty, vocabulary_path()), encode_texts(empty, vocabulary_path()),
    ):
        assert result.count() == 0


# ---------------------------------------------------------------- rows that break the usual promises


def test_passages_and_strings_of_rows_without_or_with_repeated_ids(spark):
    long, short = " ".join(f"w{i}" for i in range(200)), " ".join(f"w{i}" for i in range(50))
    rows = [(1, long), (None, long), (None, short), (2, short), (2, long), (3, "w1 w2")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    words = drop_repeated_passages(frame).collect()
    assert sorted(str((r.doc_id, r.n_removed)) for r in words) == sorted(map(str, [(1, 0), (None, 0), (None, 0), (2, 50), (2, 200), (3, 0)]))
    strings = drop_repeated_strings(frame, 50).collect()
    assert [r.n_removed for r in strings if r.doc_id is None] == [0, 0] and len(strings) == 6


def test_address_with_thousands_of_zeros():
    text = "at " + "0" * 5000 + "1.2.3.4 and 5000" + "9" * 5000 + ".2.3.4"
    assert [text[s.start : s.end] for s, _ in private_spans(text) if KINDS[s.kind] == "ip"] == ["0" * 5000 + "1.2.3.4"]


def test_lines_with_carriage_returns(spark):
    run = ["First line", "second line", "third line"]
    rows = [(1, "\r\n".join(run)), (2, "\n".join(["own", *run])), (3, "a\r\n\r\n\r\n\r\nb"), (4, "c\r\n\r\n\r\n\r\nd")]
    got = {r.row.doc_id: r.text for r in drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: rows[0][1], 2: "own", 3: rows[2][1], 4: rows[3][1]}


def test_idle_encoder_is_released(monkeypatch):
    class Shared:
        value = Path(vocabulary_path()).read_text(encoding="utf-8")

    monkeypatch.setattr(bpe, "IDLE_SECONDS", 0.2)
    for _ in range(2):
        with bpe.encoder(Shared) as words:
            time.sleep(0.4)
            assert bpe._encoders and list(words.encode(pa.array(["the"]))) != [b""]
    time.sleep(1)
    assert not bpe._encoders
