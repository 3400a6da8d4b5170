"""Sequence patterns over login events, per user in (login_ms, arrival_seq)
order.  Actions compare exactly: 'login' or 'LOGIN ' are not 'LOGIN'."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.operators.patterns import followed_by, match_pair, with_next
from riverbed.operators.scan import TIME_CHUNK_MS, time_chunk
from riverbed.sources.tables import read_table

ORDER = ["login_ms", "arrival_seq"]
FIELDS = ["login_ms", "arrival_seq", "action"]


def logins(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "login_events", ["user_id", "action", "login_ms", "arrival_seq"])


def _is(action: str):
    return F.coalesce(F.col("action") == F.lit(action), F.lit(False))


def second_logins(paired: DataFrame) -> DataFrame:
    """LOGINs whose next event, in struct ``nxt``, is a LOGIN."""
    return paired.where(_is("LOGIN") & F.coalesce(F.col("nxt.action") == "LOGIN", F.lit(False))) \
        .select("user_id", F.col("arrival_seq").alias("first_seq"), F.col("login_ms").alias("first_ms"),
                F.col("nxt.arrival_seq").alias("second_seq"), F.col("nxt.login_ms").alias("second_ms"))


def repeated_login_matches(spark: SparkSession, root: str,
                           chunk_ms: int = TIME_CHUNK_MS) -> DataFrame:
    """Each LOGIN immediately followed by another LOGIN of the same user;
    matches overlap."""
    return second_logins(with_next(logins(spark, root), ["user_id"], ORDER, FIELDS,
                                   time_chunk("login_ms", chunk_ms), "nxt", ["arrival_seq"]))


def login_session_durations(spark: SparkSession, root: str,
                            chunk_ms: int = TIME_CHUNK_MS) -> DataFrame:
    """Each LOGIN whose next event is a LOGOUT, with the session length."""
    m = match_pair(logins(spark, root), ["user_id"], ORDER, FIELDS, _is("LOGIN"),
                   lambda n: F.coalesce(n["action"] == "LOGOUT", F.lit(False)),
                   time_chunk("login_ms", chunk_ms), ["arrival_seq"])
    return m.select("user_id", F.col("arrival_seq").alias("login_seq"), "login_ms",
                    F.col("nxt.login_ms").alias("logout_ms"),
                    (F.col("nxt.login_ms") - F.col("login_ms")).alias("duration_ms"))


def rapid_logins(paired: DataFrame, limit_ms: int) -> DataFrame:
    """LOGINs repeated within ``limit_ms`` ('match') or later or never ('timeout'),
    from events with the next one in struct ``nxt``."""
    nxt = F.col("nxt")
    next_login = F.coalesce(nxt["action"] == "LOGIN", F.lit(False))
    quick = next_login & (nxt["login_ms"] - F.col("login_ms") < F.lit(limit_ms))
    kind = (F.when(quick, F.lit("match"))
            .when(next_login | nxt.isNull(), F.lit("timeout")))
    out = paired.where(_is("LOGIN")).withColumn("kind", kind).where(F.col("kind").isNotNull())
    return out.select("user_id", F.col("arrival_seq").alias("first_seq"),
                      F.col("login_ms").alias("first_ms"), "kind",
                      F.when(quick, nxt["arrival_seq"]).alias("next_seq"),
                      F.when(quick, nxt["login_ms"]).alias("next_ms"))


def rapid_relogin_matches(spark: SparkSession, root: str, limit_ms: int = 10_000,
                          chunk_ms: int = TIME_CHUNK_MS) -> DataFrame:
    """LOGIN then LOGIN within ``limit_ms`` ('match'), or LOGINs whose pattern
    timed out: the next LOGIN came too late or no event followed ('timeout')."""
    return rapid_logins(with_next(logins(spark, root), ["user_id"], ORDER, FIELDS,
                                  time_chunk("login_ms", chunk_ms), "nxt", ["arrival_seq"]), limit_ms)


def logins_with_reset(found: DataFrame) -> DataFrame:
    """Logins with the later PASSWORD_RESET in struct ``nxt``."""
    return found.select("user_id", F.col("arrival_seq").alias("login_seq"), "login_ms",
                        F.col("nxt.arrival_seq").alias("reset_seq"), F.col("nxt.login_ms").alias("reset_ms"))


def login_reset_followed_by(spark: SparkSession, root: str,
                            chunk_ms: int = TIME_CHUNK_MS) -> DataFrame:
    """Each LOGIN with the user's first later PASSWORD_RESET, any events between."""
    return logins_with_reset(followed_by(logins(spark, root), ["user_id"], ORDER, FIELDS, _is("LOGIN"),
                                         _is("PASSWORD_RESET"), time_chunk("login_ms", chunk_ms), "nxt",
                                         ["arrival_seq"]))
