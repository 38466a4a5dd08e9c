"""Users: profiles, admission and the node table.

Onboarding admits each requested id once, looks its profile up in the relational
tables (user and city), publishes a user event and adds a node to the graph store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from followgraph.functions.labels import gender_label
from followgraph.operators.graph import NODE_COLUMNS, with_labels
from followgraph.schemas import ACTIVE_LABEL, USER_EVENT_FIELDS

PROFILE_COLUMNS = ["id", "city_id", "age", "gender", "city", "state"]
USER_EVENT_COLUMNS = [n for n, _ in USER_EVENT_FIELDS]


#: Most city rows the city table may have to be broadcast to every task.
MAX_BROADCAST_CITIES = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else unchanged
    (the join then shuffles both sides).  The check reads at most ``max_rows + 1`` rows."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def enrich_users(accounts: DataFrame, cities: DataFrame) -> DataFrame:
    """Accounts joined to their city (inner join on ``city_id``), with city and state as
    stored.  The city table is a small dimension, so it is broadcast (after a size check)
    and the accounts are never shuffled.  Columns: ``id, city_id, age, gender, city,
    state``."""
    dim = bounded_broadcast(cities.select("city_id", "city", "state"), MAX_BROADCAST_CITIES)
    return accounts.join(dim, "city_id").select(*PROFILE_COLUMNS)


def label_gender(users: DataFrame, column: str = "gender") -> DataFrame:
    """Add ``gender_label``, the two-valued label the graph store uses."""
    return users.withColumn("gender_label", gender_label(column))


def profile_records(requests: DataFrame, profiles: DataFrame, id_col: str = "userId") -> DataFrame:
    """User-event records for requested ids from enriched profiles.

    ``requests`` has ``id_col`` and ``ts``.  A miss (no profile, which includes a null
    or unknown city) gives ``cityId = -1``, ``age = -1`` and null text; ``isActive`` is
    always true.
    """
    p = profiles.select(F.col("id").alias("_pid"), F.col("city_id").alias("_city_id"), F.col("age").alias("_age"),
                        F.col("gender").alias("_gender"), F.col("city").alias("_city"), F.col("state").alias("_state"))
    j = requests.join(p, requests[id_col] == p["_pid"], "left")
    hit = F.col("_pid").isNotNull()
    return j.select(
        F.col(id_col).cast("long").alias("userId"),
        F.when(hit, F.col("_city_id")).otherwise(F.lit(-1)).cast("int").alias("cityId"),
        F.when(hit, F.col("_age")).otherwise(F.lit(-1)).cast("int").alias("age"),
        F.when(hit, F.col("_gender")).alias("gender"),
        F.when(hit, F.col("_city")).alias("city"),
        F.when(hit, F.col("_state")).alias("state"),
        F.col("ts").cast("long").alias("ts"),
        F.lit(True).alias("isActive"),
    )


def lookup_profiles(requests: DataFrame, accounts: DataFrame, cities: DataFrame) -> DataFrame:
    """One user-event record per distinct requested id, with its least request time.
    Admission is not checked here."""
    ids = (requests.where(F.col("user_id").isNotNull())
                   .groupBy(F.col("user_id").alias("userId")).agg(F.min("ts").alias("ts")))
    return profile_records(ids, enrich_users(accounts, cities))


def active_user_ids(nodes: DataFrame, user_events: DataFrame | None = None) -> DataFrame:
    """The set of onboarded user ids: every id with a node row or a decoded user event.
    Members are never removed; adding the same events again changes nothing."""
    ids = nodes.select("userId")
    if user_events is not None:
        ids = ids.unionByName(user_events.select("userId"))
    return ids.where(F.col("userId").isNotNull()).distinct()


def admit_new_users(requests: DataFrame, active: DataFrame) -> DataFrame:
    """Admit each requested id at most once.

    Requests with a null id or time, and requests of already active ids, are dropped;
    each remaining id keeps its request with the least time, then least request id.
    Columns: ``user_id, request_id, ts``.
    """
    live = requests.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    live = live.join(active.select(F.col("userId").alias("user_id")), "user_id", "left_anti")
    first = F.min(F.struct("ts", "request_id")).alias("_first")
    return live.groupBy("user_id").agg(first).select("user_id", "_first.request_id", "_first.ts")


def signup_events(requests: DataFrame, active: DataFrame, accounts: DataFrame, cities: DataFrame) -> DataFrame:
    """Admitted signups as user events ready to publish: the eight user-event columns
    plus ``value``, their JSON text (null fields left out)."""
    admitted = admit_new_users(requests, active).select(F.col("user_id").alias("userId"), "ts")
    records = profile_records(admitted, enrich_users(accounts, cities))
    return records.withColumn("value", F.to_json(F.struct(*[F.col(c) for c in USER_EVENT_COLUMNS])))


def user_event_rank():
    """Order of a user's events for picking its first one: least ``ts`` (events without a
    time last), then least partition and offset."""
    return F.struct(F.col("ts").isNull().alias("_no_ts"), F.col("ts").alias("_ts"),
                    F.col("partition").alias("_p"), F.col("offset").alias("_o"))


def first_user_events(user_events: DataFrame) -> DataFrame:
    """Each user's first event (see ``user_event_rank``): the eight user-event columns plus
    ``partition`` and ``offset``.  One aggregate per user, combined map-side."""
    row = F.struct(*[F.col(c) for c in USER_EVENT_COLUMNS], "partition", "offset")
    first = F.min(F.struct(user_event_rank().alias("_rank"), row.alias("_row"))).alias("_m")
    return user_events.groupBy("userId").agg(first).select("_m._row.*")


def new_user_nodes(nodes: DataFrame, user_events: DataFrame, labels: tuple[str, ...] = (ACTIVE_LABEL,)) -> DataFrame:
    """Nodes to add for users with a decoded user event but no node row.

    Each new node comes from the user's first event (``first_user_events``); its fields
    are as sent and it carries ``labels``.  Merging a later batch's events with this
    result again gives the same nodes, so the function serves both backfills and
    micro-batches.
    """
    fresh = user_events.join(nodes.select("userId").distinct(), "userId", "left_anti")
    return with_labels(first_user_events(fresh), labels).select(*NODE_COLUMNS)


def refreshed_nodes(nodes: DataFrame, profiles: DataFrame) -> DataFrame:
    """Node rows with the profile columns of ``profiles`` (see ``enrich_users``), nulls included.

    Nodes without a profile keep theirs; all other columns and the number of rows stay.
    """
    fresh = profiles.select(F.col("id").alias("userId"), F.lit(True).alias("_found"), F.col("city_id").alias("_cityId"),
                            *[F.col(c).alias(f"_{c}") for c in ("age", "gender", "city", "state")])
    columns = [F.when(F.col("_found"), F.col(f"_{c}")).otherwise(F.col(c)).alias(c) if f"_{c}" in fresh.columns else F.col(c) for c in nodes.columns]
    return nodes.join(fresh, "userId", "left").select(*columns)
