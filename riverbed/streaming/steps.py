"""Patterns, silences, bursts, sessions and running state on streams.

Each function here is a *step* for :class:`~riverbed.streaming.ordered.OrderedStream`:
it gets events in which nothing is missing up to ``progress.until_ms``, returns what
is certain by then, and keeps the events that later ones can still turn into a result.
"""

from __future__ import annotations

import bisect
import itertools
from collections import Counter
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.operators.joins import asof_join
from riverbed.operators.patterns import followed_by, with_next
from riverbed.operators.scan import TIME_CHUNK_MS, Prefix, Shift, keyed_scan, time_chunk
from riverbed.operators.whole_windows import WindowFunction, apply_to_windows
from riverbed.operators.windows import sessionize
from riverbed.plans import logins
from riverbed.sinks.outputs import computed_once
from riverbed.streaming.jobs import ORDER_SCHEMA, SENSOR_SCHEMA
from riverbed.streaming.ordered import Feed, OrderedStream, Progress, Step, rows_of

LOGIN_SCHEMA = "user_id string, action string, login_ms bigint, arrival_seq bigint"
CLICK_SCHEMA = "user_id string, page string, click_ms bigint, arrival_seq bigint"
# How far events may lag before results have to be worked out again.
DELAY_MS = 3 * 3_600_000


def adjacent_events(feed: str, matches: Callable[[DataFrame], DataFrame], chunk_ms: int = TIME_CHUNK_MS) -> Step:
    """Patterns over an event and the one right after it.

    ``matches`` selects results from events with the next one's row in struct
    ``nxt``, which is null only for a key's last event once the feed has ended.
    One event per key is kept: its latest.
    """
    def step(events: DataFrame, progress: Progress) -> tuple[DataFrame, DataFrame]:
        paired = computed_once(with_next(events, ["key"], ["event_ms", "event_id"], [feed], time_chunk("event_ms", chunk_ms)))
        known = paired if progress.ended else paired.where("nxt IS NOT NULL")
        return matches(known.select(f"{feed}.*", F.col(f"nxt.{feed}").alias("nxt"))), paired.where("nxt IS NULL").drop("nxt")

    return step


def eventually_followed(feed: str, first: Column, later: Column, matches: Callable[[DataFrame], DataFrame],
                        chunk_ms: int = TIME_CHUNK_MS) -> Step:
    """Patterns over an event where ``first`` holds and the next one where ``later`` does, whatever lies between.

    ``matches`` selects results from the first events with the later one's row in
    struct ``nxt``.  First events are kept until their partner comes.
    """
    def step(events: DataFrame, _progress: Progress) -> tuple[DataFrame, DataFrame]:
        fields = ["event_ms", "event_id", feed]
        found = computed_once(followed_by(events, ["key"], ["event_ms", "event_id"], fields, first, later,
                                          time_chunk("event_ms", chunk_ms), "nxt", keep_open=True))
        return (matches(found.where("nxt IS NOT NULL").select(f"{feed}.*", F.col(f"nxt.{feed}").alias("nxt"))),
                found.where("nxt IS NULL").drop("nxt"))

    return step


def silences(key: str, time: str, after_ms: int, chunk_ms: int = TIME_CHUNK_MS) -> Step:
    """Alerts for keys that go quiet for more than ``after_ms``.

    An alert is due as soon as event time has passed its deadline, without a
    further event of that key.  Once the key speaks again, a second row for the
    same silence names the time; see :func:`latest_alerts`.
    """
    def step(events: DataFrame, progress: Progress) -> tuple[DataFrame, DataFrame]:
        # Of events at the same time one is enough.
        events = events.dropDuplicates(["key", "event_ms"])
        timed = computed_once(keyed_scan(events, ["key"], ["event_ms"], [Shift("next_ms", F.col("event_ms"), +1)],
                                         time_chunk("event_ms", chunk_ms)))
        deadline, until = F.col("event_ms") + F.lit(after_ms), F.lit(progress.until_ms)
        due = (deadline <= until) & (deadline > F.lit(progress.since_ms)) & F.col("next_ms").isNull()
        alerts = timed.where(due | (F.col("next_ms") > deadline))
        return (alerts.select(F.col("key").alias(key), F.col("event_ms").alias(f"last_{time}"), deadline.alias("alert_ms"),
                              F.col("next_ms").alias(f"next_{time}")), timed.where("next_ms IS NULL").drop("next_ms"))

    return step


def latest_alerts(alerts: DataFrame) -> DataFrame:
    """One row per silence, with the time at which it was broken, if it was."""
    *same, broken = alerts.columns
    return alerts.groupBy(*same).agg(F.max(broken).alias(broken))


def login_runs(logins: DataFrame, limit_ms: int, chunk_ms: int = TIME_CHUNK_MS) -> DataFrame:
    """Runs of neighbouring LOGINs of a user, each less than ``limit_ms`` after the one before; single ones too."""
    chunk, order = time_chunk("login_ms", chunk_ms), ["login_ms", "arrival_seq"]
    is_login = F.coalesce(F.col("action") == "LOGIN", F.lit(False))
    after = keyed_scan(logins.select("user_id", *order, is_login.alias("is_login")), ["user_id"], order,
                       [Shift("before", F.struct("is_login", "login_ms"), -1)], chunk)
    goes_on = F.coalesce(F.col("before.is_login") & (F.col("login_ms") - F.col("before.login_ms") < limit_ms), F.lit(False))
    starts = F.when(F.col("is_login") & ~goes_on, F.struct(*order))
    return keyed_scan(after, ["user_id"], order, [Prefix("run", "max", starts)], chunk).where("is_login") \
        .groupBy("user_id", "run").agg(F.max("login_ms").alias("last_ms"), F.count(F.lit(1)).alias("logins")) \
        .select("user_id", F.col("run.arrival_seq").alias("first_seq"), F.col("run.login_ms").alias("first_ms"), "last_ms", "logins")


def with_clicks(bursts: DataFrame, clicks: DataFrame, limit_ms: int) -> DataFrame:
    """Count the clicks and pages of each burst's user from its start until ``limit_ms`` after its last login.

    Bursts are listed under the stretches of time they touch, so a click meets
    only bursts of its own stretch.
    """
    stretch = lambda t: F.floor(t / F.lit(limit_ms))
    end = F.col("last_ms") + F.lit(limit_ms)
    spread = bursts.withColumn("_rb_stretch", F.explode(F.sequence(stretch(F.col("first_ms")), stretch(end - 1)))).alias("b")
    c = clicks.select("user_id", "page", "click_ms", stretch(F.col("click_ms")).alias("_rb_stretch")).alias("c")
    found = spread.join(c, (F.col("b.user_id") == F.col("c.user_id")) & (F.col("b._rb_stretch") == F.col("c._rb_stretch"))
                        & (F.col("click_ms") >= F.col("first_ms")) & (F.col("click_ms") < end), "left")
    return found.groupBy(*[F.col(f"b.{x}") for x in bursts.columns]) \
        .agg(F.count("click_ms").alias("clicks"), F.countDistinct("page").alias("pages"))


def login_bursts(limit_ms: int, chunk_ms: int = TIME_CHUNK_MS) -> Step:
    """Bursts of repeated logins to one account, with what the account opened meanwhile.

    A burst is certain once ``limit_ms`` have passed since its last login.  Until
    then its user's events since its start are kept.
    """
    def step(events: DataFrame, progress: Progress) -> tuple[DataFrame, DataFrame]:
        runs = computed_once(login_runs(rows_of(events, "login_events"), limit_ms, chunk_ms))
        certain = F.lit(progress.ended) | (F.col("last_ms") + F.lit(limit_ms) <= F.lit(progress.until_ms))
        bursts = with_clicks(runs.where(certain & (F.col("logins") > 1)), rows_of(events, "page_clicks"), limit_ms)
        open_since = runs.where(~certain).groupBy(F.col("user_id").alias("_rb_key")) \
            .agg(F.min(F.struct("first_ms", "first_seq")).alias("_rb_since"))
        # Of the same millisecond, all clicks count, but only logins that are not before the run.
        place = F.struct("event_ms", F.when(F.col("feed") == "login_events", F.col("event_id")).otherwise(1 << 62))
        kept = events.join(open_since, (F.col("key") == F.col("_rb_key")) & (place >= F.col("_rb_since")), "left_semi")
        return bursts, kept

    return step


def whole_sessions(feed: str, gap_ms: int, function: WindowFunction, schema: str, chunk_ms: int = TIME_CHUNK_MS) -> Step:
    """Hand each session's complete rows to a function once nothing can join it any more.

    The rows carry ``session_start_ms`` beside the feed's columns; see
    :func:`~riverbed.operators.whole_windows.apply_to_windows`.
    """
    def step(events: DataFrame, progress: Progress) -> tuple[DataFrame, DataFrame]:
        tagged = computed_once(sessionize(events, ["key"], "event_ms", ["event_ms", "event_id"], gap_ms, time_chunk("event_ms", chunk_ms)))
        session = ["key", "session_start_ms"]
        last = tagged.groupBy(*session).agg(F.max("event_ms").alias("_rb_last"))
        over = last.where(F.lit(progress.ended) | (F.col("_rb_last") + F.lit(gap_ms) <= F.lit(progress.until_ms)))
        rows = tagged.join(over, session, "left_semi").select(*session, "event_ms", "event_id", f"{feed}.*")
        return (apply_to_windows(rows, session, ["event_ms", "event_id"], function, schema),
                tagged.join(over, session, "left_anti").drop("session_start_ms"))

    return step


def state_as_of(facts: str, versions: str, payload: list[str], name: str, chunk_ms: int = TIME_CHUNK_MS) -> Step:
    """Attach to each event of the feed ``facts`` the latest one of ``versions`` at or before it, as struct ``name``.

    One version per key is kept: its latest.
    """
    def step(events: DataFrame, _progress: Progress) -> tuple[DataFrame, DataFrame]:
        fact, version = (events.where(F.col("feed") == f) for f in (facts, versions))
        v = version.select("key", "event_ms", "event_id", *[F.col(f"{versions}.{c}").alias(c) for c in payload])
        joined = asof_join(fact.select("key", "event_ms", "event_id", facts), v, ["key"], "event_ms", "event_id", "event_ms",
                           ["event_ms", "event_id"], payload, time_chunk("_rb_t", chunk_ms), name)
        latest = version.groupBy("key").agg(F.max_by(F.struct(*version.columns), F.struct("event_ms", "event_id")).alias("r"))
        return joined.select(f"{facts}.*", name), latest.select("r.*")

    return step


def expiring_totals(feed: str, value: str, key: str, ttl_ms: int, chunk_ms: int = TIME_CHUNK_MS) -> Step:
    """Running totals that start again after more than ``ttl_ms`` without an event.

    A key's latest event is kept with the total so far, until the total has
    expired; quiet keys leave nothing behind.
    """
    def step(events: DataFrame, progress: Progress) -> tuple[DataFrame, DataFrame]:
        chunk, order = time_chunk("event_ms", chunk_ms), ["event_ms", "event_id"]
        tagged = sessionize(events, ["key"], "event_ms", order, ttl_ms, chunk)
        amount = F.coalesce("note", F.col(f"{feed}.{value}"))
        totals = computed_once(keyed_scan(tagged, ["key", "session_start_ms"], order, [Prefix("total", "sum", amount)], chunk))
        total = F.coalesce("total", F.lit(0.0))
        last = totals.groupBy("key").agg(F.max_by(F.struct(*[c for c in events.columns if c not in ("key", "note")], total.alias("note")),
                                                  F.struct(*order)).alias("r"))
        kept = last.select("key", "r.*").where(F.col("event_ms") + F.lit(ttl_ms) >= F.lit(progress.until_ms)).select(*events.columns)
        return totals.where("note IS NULL").select(F.col("key").alias(key), F.col("event_id").alias("arrival_seq"), total.alias("running_total")), kept

    return step


def _login_stream(spark: SparkSession, folder: str, source: str, step: Step, delay_ms: int) -> OrderedStream:
    return OrderedStream(spark, folder, [Feed("login_events", source, LOGIN_SCHEMA, "user_id", "login_ms", delay_ms=delay_ms)], step, "user_id")


def repeated_login_stream(spark: SparkSession, source: str, folder: str, delay_ms: int = DELAY_MS) -> OrderedStream:
    """Each LOGIN that another LOGIN of the user follows at once."""
    return _login_stream(spark, folder, source, adjacent_events("login_events", logins.second_logins), delay_ms)


def rapid_relogin_stream(spark: SparkSession, source: str, folder: str, limit_ms: int = 10_000, delay_ms: int = DELAY_MS) -> OrderedStream:
    """LOGINs repeated within ``limit_ms``, and those whose pattern timed out."""
    return _login_stream(spark, folder, source, adjacent_events("login_events", lambda n: logins.rapid_logins(n, limit_ms)), delay_ms)


def login_reset_stream(spark: SparkSession, source: str, folder: str, delay_ms: int = DELAY_MS) -> OrderedStream:
    """Each LOGIN with the user's next PASSWORD_RESET, any events between."""
    action = F.col("login_events.action")
    step = eventually_followed("login_events", F.coalesce(action == "LOGIN", F.lit(False)),
                               F.coalesce(action == "PASSWORD_RESET", F.lit(False)), logins.logins_with_reset)
    return _login_stream(spark, folder, source, step, delay_ms)


def silence_stream(spark: SparkSession, source: str, folder: str, after_ms: int = 600_000, delay_ms: int = DELAY_MS) -> OrderedStream:
    """Sensors that send nothing for more than ``after_ms``."""
    feed = Feed("sensor_readings", source, SENSOR_SCHEMA, "sensor_id", "reading_ms", delay_ms=delay_ms)
    return OrderedStream(spark, folder, [feed], silences("sensor_id", "reading_ms", after_ms), "sensor_id")


def login_burst_stream(spark: SparkSession, logins: str, clicks: str, folder: str, limit_ms: int = 300_000,
                       delay_ms: int = DELAY_MS) -> OrderedStream:
    """Bursts of repeated logins with the pages opened during and right after them, from two feeds."""
    feeds = [Feed("login_events", logins, LOGIN_SCHEMA, "user_id", "login_ms", delay_ms=delay_ms),
             Feed("page_clicks", clicks, CLICK_SCHEMA, "user_id", "click_ms", delay_ms=delay_ms)]
    return OrderedStream(spark, folder, feeds, login_bursts(limit_ms), "user_id")


def click_login_state_stream(spark: SparkSession, clicks: str, logins: str, folder: str, delay_ms: int = DELAY_MS) -> OrderedStream:
    """Each click with the user's latest login-feed action, in struct ``login``, from two feeds."""
    feeds = [Feed("page_clicks", clicks, CLICK_SCHEMA, "user_id", "click_ms", delay_ms=delay_ms),
             Feed("login_events", logins, LOGIN_SCHEMA, "user_id", "login_ms", delay_ms=delay_ms)]
    return OrderedStream(spark, folder, feeds, state_as_of("page_clicks", "login_events", ["action"], "login"), "user_id")


def expiring_total_stream(spark: SparkSession, source: str, folder: str, ttl_ms: int = 3_600_000, delay_ms: int = DELAY_MS) -> OrderedStream:
    """Running total per customer that is forgotten after ``ttl_ms`` without an order."""
    feed = Feed("order_events", source, ORDER_SCHEMA, "customer_id", "order_ms", delay_ms=delay_ms)
    return OrderedStream(spark, folder, [feed], expiring_totals("order_events", "amount", "customer_id", ttl_ms), "customer_id", "double")


def median_temperature(key: tuple, parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Exact median of a sensor's session, from counts per temperature."""
    counts: Counter[float] = Counter()
    for rows in parts:
        counts.update(rows["temperature"].dropna().value_counts().to_dict())
    n = sum(counts.values())
    values = sorted(counts.items())
    at = list(itertools.accumulate(c for _, c in values))
    middle = [values[bisect.bisect_right(at, i)][0] for i in ((n - 1) // 2, n // 2)] if n else [None]
    yield pd.DataFrame({"sensor_id": [key[0]], "session_start_ms": [key[1]], "n": [n], "median": [sum(middle) / len(middle) if n else None]})


def session_median_stream(spark: SparkSession, source: str, folder: str, gap_ms: int = 600_000, delay_ms: int = DELAY_MS) -> OrderedStream:
    """Median temperature of each session of a sensor: readings at most ``gap_ms`` apart."""
    feed = Feed("sensor_readings", source, SENSOR_SCHEMA, "sensor_id", "reading_ms", delay_ms=delay_ms)
    step = whole_sessions("sensor_readings", gap_ms, median_temperature, "sensor_id string, session_start_ms long, n long, median double")
    return OrderedStream(spark, folder, [feed], step, "sensor_id")
