"""Streaming jobs over lookup service requests.

Requests are deduplicated and processed by event time rather than arrival time. State is keyed by
time slot, which spreads a high-volume client across many tasks.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lectern.functions.values import MICROS_PER_MINUTE, time_bucket
from lectern.lookups import log
from lectern.operators.joins import skew_join
from lectern.sources.inputs import read_input
from lectern.sources.keyed import KeyedTable
from lectern.sources.scratch import materialize_and_measure
from lectern.sources.store import Store
from lectern.sources.tables import (
    INSTANT,
    LONG,
    LOOKUP_REQUESTS,
    TALKS,
    TEXT,
    Table,
    build_struct,
)
from lectern.streaming.runner import (
    DEFAULT_OPTIONS,
    StreamOptions,
    append_rows,
    apply_updates,
    read_stream,
)

MIN_OPENS = 3
VISIT_GAP_MINUTES = 30
FOLLOW_UP_MINUTES = 10
SLOTS_PER_DAY = 24 * 60 // VISIT_GAP_MINUTES

POPULAR_TALKS = Table(
    "popular_talks",
    build_struct(window_start=INSTANT, slug=TEXT, title=TEXT, opens=LONG),
)
CLIENT_VISITS = Table(
    "client_visits",
    build_struct(
        client_id=LONG,
        first_slot=LONG,
        last_slot=LONG,
        started_at=INSTANT,
        ended_at=INSTANT,
        requests=LONG,
        talk_requests=LONG,
    ),
)
SEARCH_FOLLOW_UPS = Table(
    "search_follow_ups",
    build_struct(
        search_id=LONG,
        open_id=LONG,
        tool=TEXT,
        argument=TEXT,
        searched_at=INSTANT,
        slug=TEXT,
    ),
)


def count_opens_per_window(requests: DataFrame) -> DataFrame:
    """Count talk requests per slug in 24-hour windows that slide every 6 hours."""
    return (
        log.get_talk_requests(requests)
        .groupBy(F.window("requested_at", "24 hours", "6 hours"), "slug")
        .agg(F.count("*").alias("opens"))
        .select(F.col("window.start").alias("window_start"), "slug", "opens")
    )


def aggregate_activity_per_slot(requests: DataFrame) -> DataFrame:
    """Aggregate requests into one partial visit per client and time slot.

    A slot is too short to contain an inactivity gap that would end a visit.
    """
    slot = time_bucket("requested_at", VISIT_GAP_MINUTES)
    return requests.groupBy(
        "client_id", slot.alias("first_slot"), slot.alias("last_slot")
    ).agg(
        F.min("requested_at").alias("started_at"),
        F.max("requested_at").alias("ended_at"),
        F.count("*").alias("requests"),
        F.count_if(F.col("tool") == log.GET_TALK).alias("talk_requests"),
    )


def find_adjacent_visits(stored_visits: DataFrame, activity: DataFrame) -> DataFrame:
    """Find stored visits that may overlap or adjoin new activity, matching on client and day."""

    def explode_days(margin_slots: int) -> Column:
        bounds = (F.col("first_slot") - margin_slots, F.col("last_slot") + margin_slots)
        return F.explode(
            F.sequence(*[F.floor(slot / SLOTS_PER_DAY) for slot in bounds])
        )

    active_days = activity.select("client_id", explode_days(1).alias("day"))
    return skew_join(
        stored_visits.withColumn("day", explode_days(0)),
        active_days,
        ["client_id", "day"],
        "left_semi",
    )


def merge_visits(partial_visits: DataFrame) -> DataFrame:
    """Merge partial visits, keying each by its first slot and tombstoning its other keys.

    A tombstone (``withdrawn``) spans the whole visit, so any lookup that finds the replaced row
    also finds the tombstone. Each client's window partition has at most two rows per slot.
    """
    client_window = Window.partitionBy("client_id").orderBy("started_at", "ended_at")
    preceding_window, running_window = (
        client_window.rowsBetween(Window.unboundedPreceding, end) for end in (-1, 0)
    )
    gap_micros = F.unix_micros("started_at") - F.max(F.unix_micros("ended_at")).over(
        preceding_window
    )
    return (
        partial_visits.withColumn(
            "opens", gap_micros > VISIT_GAP_MINUTES * MICROS_PER_MINUTE
        )
        .withColumn("visit_no", F.count_if("opens").over(running_window))
        .groupBy("client_id", "visit_no")
        .agg(
            F.sort_array(F.collect_set("first_slot")).alias("slots"),
            F.min("started_at").alias("started_at"),
            *[F.max(name).alias(name) for name in ("last_slot", "ended_at")],
            *[F.sum(name).alias(name) for name in ("requests", "talk_requests")],
        )
        .select("*", F.posexplode("slots").alias("place", "first_slot"))
        .withColumn("withdrawn", F.col("place") > 0)
    )


def join_search_follow_ups(requests: DataFrame) -> DataFrame:
    """Join each search to the talks the same client requested within the next ten minutes."""
    client_requests = requests.dropna(subset=["client_id"])
    slot = time_bucket("requested_at", FOLLOW_UP_MINUTES)
    searches = log.deduplicate_requests(
        log.filter_by_tools(client_requests, *log.SEARCH_TOOLS)
    ).select(
        "client_id",
        F.explode(F.array(slot, slot + 1)).alias("slot"),
        F.col("request_id").alias("search_id"),
        "tool",
        "argument",
        F.col("requested_at").alias("searched_at"),
    )
    opens = log.get_talk_requests(client_requests).select(
        "client_id",
        slot.alias("slot"),
        F.col("request_id").alias("open_id"),
        "slug",
        F.col("requested_at").alias("opened_at"),
    )
    deadline = F.col("searched_at") + F.expr(f"INTERVAL {FOLLOW_UP_MINUTES} MINUTES")
    return (
        searches.join(opens, ["client_id", "slot"])
        .filter(
            (F.col("opened_at") > F.col("searched_at"))
            & (F.col("opened_at") <= deadline)
        )
        .select(SEARCH_FOLLOW_UPS.columns)
    )


def stream_popular_talks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Maintain a table of talks opened at least three times in a 24-hour sliding window."""
    store = Store(spark, output_dir)
    table = KeyedTable(store, POPULAR_TALKS, ["window_start", "slug"])
    titles = read_input(spark, data_dir, TALKS).select("slug", "title")

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch.join(titles, "slug"), batch_id)

    counts = count_opens_per_window(
        read_stream(spark, data_dir, LOOKUP_REQUESTS, options)
    )
    apply_updates(
        counts.filter(F.col("opens") >= MIN_OPENS), store, POPULAR_TALKS, upsert_batch
    )
    return table.read()


def stream_client_visits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Maintain a table of client visits: sessions that end after over 30 minutes of inactivity."""
    store = Store(spark, output_dir)
    table = KeyedTable(store, CLIENT_VISITS, ["client_id", "first_slot"])

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        activity, min_slot, max_slot = materialize_and_measure(
            aggregate_activity_per_slot(batch),
            F.min("first_slot") - 1,
            F.max("last_slot") + 1,
        )
        overlaps_batch = (F.col("last_slot") >= F.lit(min_slot)) & (
            F.col("first_slot") <= F.lit(max_slot)
        )
        adjacent_visits = table.current(
            find_adjacent_visits(table.near(activity).filter(overlaps_batch), activity)
        )
        table.upsert(merge_visits(activity.unionByName(adjacent_visits)), batch_id)

    requests = read_stream(spark, data_dir, LOOKUP_REQUESTS, options).dropna(
        subset=["client_id"]
    )
    unique_requests = log.deduplicate_requests(
        requests.select("request_id", "requested_at", "client_id", "tool")
    )
    apply_updates(unique_requests, store, CLIENT_VISITS, upsert_batch)
    return table.read().drop("first_slot", "last_slot")


def stream_search_follow_ups(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Maintain a table of searches and the talks opened soon after, to measure search success."""
    follow_ups = join_search_follow_ups(
        read_stream(spark, data_dir, LOOKUP_REQUESTS, options)
    )
    return append_rows(follow_ups, Store(spark, output_dir), SEARCH_FOLLOW_UPS)
