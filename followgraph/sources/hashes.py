"""Key/value hashes: the per-user counter store.

The store keeps one hash per user under ``followstats:<userId>`` with text fields
``userId``, ``followers`` and ``followings``.  Offline it is a table of
``key string, fields map<string,string>``; a connector for a live store would return
the same shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from followgraph.functions.parsing import whole_number
from followgraph.schemas import COUNTER_PREFIX


def read_keyed_hashes(hashes: DataFrame, prefix: str, fields: list[str]) -> DataFrame:
    """The hashes whose key starts with ``prefix:``, one text column per wanted field
    (an absent field is null)."""
    out = hashes.where(F.startswith(F.col("key"), F.lit(prefix + ":")))
    return out.select("key", *[F.try_element_at("fields", F.lit(f)).alias(f) for f in fields])


def stored_counters(hashes: DataFrame, prefix: str = COUNTER_PREFIX) -> DataFrame:
    """Typed follower and following counts from the counter hashes.

    Only keys that are exactly ``<prefix>:`` followed by digits are counters (case
    matters); other keys sharing the store are skipped.  The user id is the number in
    the key, not the hash's own ``userId`` field.  A counter field that spells a whole
    number (blanks around it allowed) gives that number, anything else gives 0.
    Columns: ``userId, followers, followings``.
    """
    counters = hashes.where(F.col("key").rlike(f"^{prefix}:[0-9]+$"))
    return counters.select(
        F.substring_index("key", ":", -1).try_cast("bigint").alias("userId"),
        F.coalesce(whole_number(F.try_element_at("fields", F.lit("followers"))), F.lit(0)).alias("followers"),
        F.coalesce(whole_number(F.try_element_at("fields", F.lit("followings"))), F.lit(0)).alias("followings"),
    )


def counters_as_hashes(stats: DataFrame, prefix: str = COUNTER_PREFIX) -> DataFrame:
    """Typed counters rendered back as store hashes (all fields text)."""
    uid = F.col("userId").cast("string")
    return stats.select(
        F.concat(F.lit(prefix + ":"), uid).alias("key"),
        F.create_map(
            F.lit("userId"), uid,
            F.lit("followers"), F.col("followers").cast("string"),
            F.lit("followings"), F.col("followings").cast("string"),
        ).alias("fields"),
    )


def with_fields_set(hashes: DataFrame, fresh: DataFrame) -> DataFrame:
    """The store ``hashes`` after setting the fields of ``fresh`` (both ``key, fields``).

    As in a key/value store, a write sets single fields: others of the same key stay.
    """
    new = fresh.select(F.col("key"), F.col("fields").alias("_new"))
    kept = F.map_filter("fields", lambda name, value: ~F.array_contains(F.map_keys("_new"), name))
    merged = F.when(F.col("_new").isNull(), F.col("fields")).otherwise(F.map_concat(F.coalesce(kept, F.map_filter("_new", lambda name, value: F.lit(False))), "_new"))
    return hashes.join(new, "key", "full_outer").select("key", merged.alias("fields"))
