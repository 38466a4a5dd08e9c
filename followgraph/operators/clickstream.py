"""Clickstream of the partner pages: cleaning, session summaries and traffic panels.

Rows arrive as delivered text.  Every summary first drops rows repeated verbatim, then
parses times and amounts with built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from followgraph.functions.parsing import decimal_amount, epoch_ms_or_iso
from followgraph.schemas import CLICKSTREAM_COLUMNS

AMOUNT_TYPE = "decimal(18,2)"


def distinct_clicks(web: DataFrame) -> DataFrame:
    """Clickstream rows with verbatim repeats removed."""
    return web.select(*[n for n, _ in CLICKSTREAM_COLUMNS]).distinct()


def normalised(col: str):
    """Lower-case text with blanks trimmed (null stays null)."""
    return F.lower(F.trim(F.col(col)))


def clickstream_sessions(web: DataFrame) -> DataFrame:
    """One row per session: least non-empty user id, first and last event time (epoch ms),
    hits, cart total and number of distinct platforms."""
    rows = distinct_clicks(web).where(F.col("session_id").isNotNull())
    rows = rows.select("session_id",
                       F.when(F.col("user_id") != F.lit(""), F.col("user_id")).alias("_uid"),
                       epoch_ms_or_iso("ts").alias("_ms"), decimal_amount("cart_amount").alias("_amt"),
                       normalised("platform").alias("_platform"))
    return rows.groupBy("session_id").agg(
        F.min("_uid").alias("user_id"), F.min("_ms").alias("start_ms"), F.max("_ms").alias("end_ms"),
        F.count(F.lit(1)).alias("hits"), F.sum("_amt").cast(AMOUNT_TYPE).alias("cart_total"),
        F.count_distinct("_platform").alias("platforms"))


def partner_daily_carts(web: DataFrame) -> DataFrame:
    """Checkout activity per partner and day: checkout hits, sessions and cart total."""
    rows = distinct_clicks(web).where(normalised("page_type") == F.lit("checkout"))
    return rows.groupBy("partner_id", "message_date").agg(
        F.count(F.lit(1)).alias("checkouts"), F.count_distinct("session_id").alias("sessions"),
        F.sum(decimal_amount("cart_amount")).cast(AMOUNT_TYPE).alias("cart_total"))


def platform_page_mix(web: DataFrame) -> DataFrame:
    """Hits, distinct users and sessions per normalised platform and page type
    (``unknown`` for a missing value)."""
    rows = distinct_clicks(web).select(
        F.coalesce(normalised("platform"), F.lit("unknown")).alias("platform"),
        F.coalesce(normalised("page_type"), F.lit("unknown")).alias("page_type"),
        F.when(F.col("user_id") != F.lit(""), F.col("user_id")).alias("_uid"), "session_id")
    return rows.groupBy("platform", "page_type").agg(
        F.count(F.lit(1)).alias("hits"), F.count_distinct("_uid").alias("users"),
        F.count_distinct("session_id").alias("sessions"))


def partner_session_funnel(web: DataFrame) -> DataFrame:
    """Per partner: sessions, those that reach the cart, and those that check out after that, with
    conversion rates.

    A checkout counts only if its time is known and later than that of a cart hit of the session.
    Columns: ``partner_id, sessions, cart_sessions, checkout_sessions, cart_rate, checkout_rate``.
    """
    rows = web.where(F.col("session_id").isNotNull() & F.col("partner_id").isNotNull()).select(
        "partner_id", "session_id", normalised("page_type").alias("_page"), epoch_ms_or_iso("ts").alias("_ms"))
    cart, checkout = F.col("_page") == F.lit("cart"), F.col("_page") == F.lit("checkout")
    sessions = rows.groupBy("partner_id", "session_id").agg(
        F.coalesce(F.bool_or(cart), F.lit(False)).alias("_cart"),
        (F.max(F.when(checkout, F.col("_ms"))) > F.min(F.when(cart, F.col("_ms")))).alias("_checkout"))
    found = sessions.groupBy("partner_id").agg(F.count(F.lit(1)).alias("sessions"), F.count_if("_cart").alias("cart_sessions"),
                                               F.count_if("_checkout").alias("checkout_sessions"))
    return found.select("*", (F.col("cart_sessions") / F.col("sessions")).alias("cart_rate"),
                        F.try_divide("checkout_sessions", "cart_sessions").alias("checkout_rate"))


def clickstream_rows(web: DataFrame) -> DataFrame:
    """The twelve clickstream columns picked by name, values untouched."""
    return web.select(*[F.col(n).cast(t).alias(n) for n, t in CLICKSTREAM_COLUMNS])
