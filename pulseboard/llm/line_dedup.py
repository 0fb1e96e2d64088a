"""Delete runs of lines that an earlier place in the corpus already has.

A run counts from three lines or ``MIN_WORDS`` words on, so one long line is a run, while
short common lines stay.  It is covered by windows: single lines and pairs with enough words, and
else three lines.

Windows are grouped by two 64-bit hashes of their lines, so that chance matches don't occur at any size.  One that starts earlier elsewhere, by (doc_id, line),
is deleted; overlapping windows make up the whole run.

Blank lines belong to the run around them and are not compared.  White space around a line
doesn't count.  Everything runs in DataFrame functions; hot lines are aggregated before they are
shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 50
SPACES = " \t\r\f\v"


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def line_windows(documents: DataFrame) -> DataFrame:
    """(doc_id, at, size, first, last, content, content_check) for each window of filled lines that makes a run.

    ``at`` and ``size`` count filled lines; ``first`` and ``last`` are line numbers in the text.
    Windows whose lines all lie in shorter ones are left out, as those have the same copies and more.
    """
    lines = F.transform(_lines(F.col("text")), lambda x, i: F.struct(i.alias("line"), F.btrim(x, F.lit(SPACES)).alias("text")))
    filled = F.transform(
        F.filter(lines, lambda x: x["text"] != ""),
        lambda x: F.struct(
            x["line"].alias("line"),
            F.xxhash64(x["text"]).alias("hash"),
            F.xxhash64(F.lit(1), x["text"]).alias("check"),
            F.size(F.split(x["text"], r"\s+")).alias("words"),
        ),
    )
    rows = documents.select("doc_id", filled.alias("lines"))
    following = F.arrays_zip("lines", F.slice("lines", 2, F.size("lines")), F.slice("lines", 3, F.size("lines")))
    places = rows.select("doc_id", F.posexplode(following).alias("at", "next")).select("doc_id", "at", "next.*").toDF("doc_id", "at", "a", "b", "c")
    a, b, c = F.col("a"), F.col("b"), F.col("c")

    def window(*of: Column) -> Column:
        content = [F.xxhash64(*(x[h] for x in of)).alias(name) for h, name in (("hash", "content"), ("check", "content_check"))]
        return F.struct(F.lit(len(of)).alias("size"), a["line"].alias("first"), of[-1]["line"].alias("last"), *content)

    def enough(*of: Column) -> Column:
        return sum((x["words"] for x in of[1:]), of[0]["words"]) >= MIN_WORDS

    windows = F.array(
        F.when(enough(a), window(a)),
        F.when(enough(a, b) & ~(enough(a) & enough(b)), window(a, b)),
        F.when(c.isNotNull() & ~(enough(a, b) & enough(b, c)), window(a, b, c)),
    )
    return places.select("doc_id", "at", F.inline(F.array_compact(windows)))


def repeated_lines(documents: DataFrame) -> DataFrame:
    """(doc_id, lines): numbers of the lines in later copies of a run."""
    windows = line_windows(documents.filter(F.col("doc_id").isNotNull()))
    place = F.struct("doc_id", "at")
    earliest = windows.groupBy("content", "content_check").agg(F.min(place).alias("source"), F.max(place).alias("final")).filter("source < final")
    later = windows.join(earliest, ["content", "content_check"]).filter(
        (F.col("doc_id") > F.col("source.doc_id")) | (F.col("at") >= F.col("source.at") + F.col("size"))
    )
    lines = later.select("doc_id", F.explode(F.sequence("first", "last")).alias("line"))
    return lines.groupBy("doc_id").agg(F.collect_set("line").alias("lines"))


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """(row, text, n_lines, n_removed): each input row, its text without later copies, and line counts.

    Rows without an id are neither changed nor taken as a source.  A null text stays null and has no
    lines; an empty text is one line.  Rows that repeat a doc_id should repeat its text.
    """
    cuts = repeated_lines(documents)
    rows = documents.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), _lines(F.col("text")).alias("all"))
    joined = rows.join(cuts, F.col("id") == F.col("doc_id"), "left")
    kept = F.array_except(F.sequence(F.lit(0), F.size("all") - 1), F.col("lines"))
    text = F.when(F.col("lines").isNull(), F.col("row.text")).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get("all", i)), "\n")
    )
    return joined.select(
        "row",
        text.alias("text"),
        F.greatest(F.size("all"), F.lit(0)).cast("long").alias("n_lines"),
        F.greatest(F.size("lines"), F.lit(0)).cast("long").alias("n_removed"),
    )
