"""Bursts of failed logins for one email, which show password guessing.

A burst is described by one row however long it is, and bursts can be joined in
any order and any grouping. So each part of a feed is reduced on its own, and the
parts are joined later.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise.functions.text import folded
from lotwise.operators.changes import match_accounts

BURST_SCHEMA = "first_request_seq long, email string, failed_logins long, first_at timestamp, last_at timestamp"


def failed_logins(users: DataFrame, requests: DataFrame) -> DataFrame:
    """Every login that matches no account, as a burst of its own."""
    answers = match_accounts(users, requests, "email", "requested_at")
    return answers.where("status = 'no_match'").select(
        F.col("request_seq").alias("first_request_seq"),
        "email",
        F.lit(1).cast("long").alias("failed_logins"),
        F.col("requested_at").alias("first_at"),
        F.col("requested_at").alias("last_at"),
    )


def _joined(bursts: DataFrame, *keys) -> DataFrame:
    return (
        bursts.groupBy(*keys)
        .agg(
            F.min(F.struct("first_at", "first_request_seq", "email")).alias("_first"),
            F.sum("failed_logins").alias("failed_logins"),
            F.max("last_at").alias("last_at"),
        )
        .select("_first.first_request_seq", "_first.email", "failed_logins", "_first.first_at", "last_at")
    )


def join_bursts(bursts: DataFrame, max_gap: dt.timedelta) -> DataFrame:
    """The bursts with those joined that have the same email, ignoring case and
    accents, and lie at most ``max_gap`` apart."""
    # Bursts that start in the same stretch of max_gap belong together. That
    # leaves one row per email and stretch, however often an email is tried.
    stretch = F.floor(F.unix_micros("first_at") / F.lit(max_gap // dt.timedelta(microseconds=1)))
    rows = _joined(bursts, folded("email"), stretch).withColumn("_key", folded("email"))
    by_time = Window.partitionBy("_key").orderBy("first_at")
    reached = F.max("last_at").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    numbered = rows.withColumn("_starts", F.col("first_at") - reached > F.lit(max_gap)).withColumn(
        "_burst", F.count_if("_starts").over(by_time.rowsBetween(Window.unboundedPreceding, 0))
    )
    return _joined(numbered, "_key", "_burst")
