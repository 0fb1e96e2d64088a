"""Audience figures kept current from small stored summaries instead of events.

``trailing_active_users`` keeps one record per user with a bit per active day; ``overlap_ranges`` keeps one
sketch of distinct users per service and day.  Both tables take in each day's arrivals
(:mod:`pulseboard.sources.merged`) and answer every later question without reading events again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulseboard.sources.merged import load_arrivals

WORD_DAYS = 64


def update_active_days(spark: SparkSession, events: DataFrame, path: str) -> DataFrame:
    """Bring the stored active days of every user up to date; return ``(user_id, days)``.

    ``days`` maps the number of a span of 64 days since 1970 to 64 bits, one per day; a user active all year
    has six entries.  Spans are merged by OR, so repeated rows and repeated loads change nothing.
    """
    number = F.unix_date(F.to_date("time"))
    bit = F.expr(f"shiftleft(1L, pmod(unix_date(to_date(time)), {WORD_DAYS}))")
    word = F.floor(number / WORD_DAYS).cast("int")

    def as_days(words: DataFrame) -> DataFrame:
        return words.groupBy("user_id").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("days"))

    def summarize(rows: DataFrame) -> DataFrame:
        return as_days(rows.groupBy("user_id", word.alias("word")).agg(F.bit_or(bit).alias("bits")))

    def merge(rows: DataFrame) -> DataFrame:
        # Dealt by user once; both groupings then work in place.
        words = rows.repartition("user_id").select("user_id", F.explode("days").alias("word", "bits"))
        return as_days(words.groupBy("user_id", "word").agg(F.bit_or("bits").alias("bits")))

    return load_arrivals(spark, path, events.select("user_id", "time", "received_at"), summarize, merge)


def trailing_active_users(active_days: DataFrame, windows: Sequence[int] = (1, 7, 30)) -> DataFrame:
    """Distinct users of the last ``windows`` days, for each day on which anyone was active.

    A user enters a window on an active day and leaves it ``n`` days after the last one, unless active
    again before.  Only these entries and exits are counted per day, then summed over the days, so the
    work per user grows with active days and not with the length of the windows.
    """
    bits = F.transform(
        F.map_entries("days"),
        lambda e: F.transform(
            F.filter(F.sequence(F.lit(0), F.lit(WORD_DAYS - 1)), lambda i: F.getbit(e["value"], i) == 1),
            lambda i: e["key"] * WORD_DAYS + i,
        ),
    )
    # One row per active day of a user, with the next one; the array stays within one user's record.
    days = active_days.select(F.array_sort(F.flatten(bits)).alias("_d")).select(
        F.explode(F.arrays_zip(F.col("_d").alias("day"), F.slice("_d", 2, F.size("_d")).alias("next"))).alias("_z"),
        F.element_at("_d", 1).alias("_first"),
    )
    day, following = F.col("_z.day"), F.col("_z.next")
    moves = [F.struct(day.alias("day"), F.lit(0).alias("n"), F.lit(1).alias("change"))]
    for n in windows:
        # A gap of n days or more: out of the window at its end, in again with the next active day.
        left = following.isNull() | (following - day > n)
        moves.append(F.when(left, F.struct((day + n).alias("day"), F.lit(n).alias("n"), F.lit(-1).alias("change"))))
        moves.append(F.when(left & following.isNotNull(), F.struct(following.alias("day"), F.lit(n).alias("n"), F.lit(1).alias("change"))))
        moves.append(F.when(day == F.col("_first"), F.struct(day.alias("day"), F.lit(n).alias("n"), F.lit(1).alias("change"))))
    per_day = (
        days.select(F.explode(F.array_compact(F.array(*moves))).alias("_m"))
        .groupBy("_m.day", "_m.n")
        .agg(F.sum("_m.change").alias("change"))
    )
    # From here on there is one row per day and window, however many users.
    so_far = F.sum("change").over(Window.partitionBy("n").orderBy("day"))
    users = per_day.withColumn("users", F.when(F.col("n") > 0, so_far))
    steps = users.groupBy("day").agg(
        F.max(F.when(F.col("n") == 0, True)).alias("active"),
        *[F.max(F.when(F.col("n") == n, F.col("users"))).alias(f"users_{n}") for n in windows],
    )
    before = Window.orderBy("day")
    filled = steps.select("day", "active", *[F.last(f"users_{n}", ignorenulls=True).over(before).alias(f"users_{n}") for n in windows])
    return filled.filter("active").select(
        F.date_from_unix_date("day").alias("day"), *[F.col(f"users_{n}").cast("long").alias(f"users_{n}") for n in windows]
    )


def update_user_sketches(spark: SparkSession, feed: DataFrame, messages: DataFrame, path: str, lg_k: int = 15) -> DataFrame:
    """Bring the stored daily user sketches up to date; return ``(service, day, users)``.

    Feed users have a row of any kind on the day, messenger users sent a message.  A theta sketch keeps at
    most ``2^lg_k`` hashes of 8 bytes (256 KB by default), however many users it covers.
    """
    columns = ["user_id", "time", "received_at"]
    events = feed.select(F.lit("feed").alias("service"), *columns).unionByName(
        messages.select(F.lit("messenger").alias("service"), *columns)
    )

    def summarize(rows: DataFrame) -> DataFrame:
        return rows.groupBy("service", F.to_date("time").alias("day")).agg(F.theta_sketch_agg("user_id", lg_k).alias("users"))

    def merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy("service", "day").agg(F.theta_union_agg("users", lg_k).alias("users"))

    return load_arrivals(spark, path, events, summarize, merge)


def overlap_ranges(sketches: DataFrame, lg_k: int = 15) -> DataFrame:
    """Users of the feed only, the messenger only, both and either, for every range of days.

    Ranges start and end on days that have a sketch.  Each range extends the one that ends a day earlier,
    so ``n`` days take ``n^2 / 2`` unions.  Figures are exact up to ``2^lg_k`` users, else estimates with
    a standard error of ``1 / sqrt(2^lg_k)`` of ``either`` (0.55% by default).
    """
    # One row per day: both services side by side, an empty sketch where one had no users.
    sides = {name: F.max(F.when(F.col("service") == name, F.col("users"))) for name in ("feed", "messenger")}
    daily = sketches.groupBy("day").agg(*[sketch.alias(name) for name, sketch in sides.items()])
    days = sketches.select(F.col("day").alias("first_day")).distinct()
    earliest = days.agg(F.min("first_day")).first()[0]
    ranges = daily.select(F.explode(F.sequence(F.lit(earliest), "day")).alias("first_day"), F.col("day").alias("last_day"), *sides)
    ranges = ranges.join(days, "first_day", "left_semi")
    growing = Window.partitionBy("first_day").orderBy("last_day").rowsBetween(Window.unboundedPreceding, 0)
    unions = ranges.select("first_day", "last_day", *[F.theta_union_agg(name, lg_k).over(growing).alias(name) for name in sides])
    figures = {
        "feed_only": F.theta_difference("feed", "messenger"),
        "messenger_only": F.theta_difference("messenger", "feed"),
        "both": F.theta_intersection("feed", "messenger"),
        "either": F.theta_union("feed", "messenger", lg_k),
    }
    return unions.select("first_day", "last_day", *[F.theta_sketch_estimate(s).cast("long").alias(n) for n, s in figures.items()])
