"""Group the records of each fetch into a capture using their ``WARC-Concurrent-To`` ids.

Crawlers link records in either direction and may write a fetch's records to different files. Each
capture is therefore built iteratively from its response: a record is added if it references, or is
referenced by, a record already in the capture.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.operators.joins import skew_join
from lectern.operators.ranking import first_per_group
from lectern.sources.scratch import materialize_and_count, materialize_and_measure

RESPONSE_TYPES = ["response", "revisit", "resource"]
AUXILIARY_TYPES = ["request", "metadata"]
AUXILIARY_RECORDS_PER_ROW = 1000


def assemble_captures(
    records: DataFrame, companions_per_row: int = AUXILIARY_RECORDS_PER_ROW
) -> DataFrame:
    """Return one row per capture: ``capture_id``, ``response``, ``requests`` and ``metadata``.

    Rows from ``read_records`` are nested with all their columns. The response may also be a revisit
    or a resource, and its record id is the capture id. A record linked to several responses is
    assigned to the nearest, with ties broken by smallest id. Orphaned records form a capture with
    no response, keyed by the smallest id they reference, or else their own. A record without an id
    is identified by its file and offset. Records are deduplicated by id, keeping the first. Other
    record types are ignored, and empty input produces an empty result.

    A capture with more than ``companions_per_row`` request and metadata records is split across
    several rows, numbered by ``part``; the response is in part 0.
    """
    record_key = F.coalesce("record_id", F.concat_ws("@", "file", "offset"))
    relevant = records.filter(
        F.col("record_type").isin(RESPONSE_TYPES + AUXILIARY_TYPES)
    )
    keyed = relevant.select(record_key.alias("name"), F.struct("*").alias("record"))
    is_response = F.col("record.record_type").isin(RESPONSE_TYPES)
    deduplicated, n_auxiliary = materialize_and_measure(
        first_per_group(keyed, ["name"], ["record.file", "record.offset"]),
        F.count_if(~is_response),
    )
    responses = deduplicated.filter(is_response)
    auxiliary = deduplicated.filter(~is_response)
    assignments = _resolve_capture_ids(responses, auxiliary, n_auxiliary)

    n_parts = F.ceil(F.count("*") / companions_per_row).alias("parts")
    oversized = assignments.groupBy("capture_id").agg(n_parts).filter("parts > 1")
    part = F.coalesce(F.pmod(F.xxhash64("name"), "parts"), F.lit(0)).alias("part")
    bucketed = skew_join(assignments, oversized, "capture_id", "left").select(
        "name", "capture_id", part
    )
    nested = (
        auxiliary.join(bucketed, "name")
        .groupBy("capture_id", "part")
        .agg(
            _records_of_type("request").alias("requests"),
            _records_of_type("metadata").alias("metadata"),
        )
    )
    response_parts = responses.selectExpr(
        "name AS capture_id", "0L AS part", "record AS response"
    )
    return response_parts.join(nested, ["capture_id", "part"], "full").withColumns(
        {column: F.coalesce(column, F.array()) for column in ("requests", "metadata")}
    )


def with_originals(captures: DataFrame, *columns: Column | str) -> DataFrame:
    """Add an ``original`` struct with the given columns of the capture each revisit refers to.

    The struct is null for non-revisits and when the original is not in ``captures``.
    """
    responses = captures.filter(F.col("response").isNotNull())
    originals = responses.select("capture_id", F.struct(*columns)).toDF(
        "target", "original"
    )
    has_reference = F.expr(
        "response.record_type = 'revisit' AND response.refers_to IS NOT NULL"
    )
    # Other captures join on their own id, since null join keys would all land in one partition.
    join_key = F.when(has_reference, F.col("response.refers_to")).otherwise(
        F.col("capture_id")
    )
    joined = skew_join(
        captures.withColumn("target", join_key), originals, "target", "left"
    )
    return joined.withColumn("original", F.when(has_reference, F.col("original"))).drop(
        "target"
    )


def _resolve_capture_ids(
    responses: DataFrame, auxiliary: DataFrame, n_pending: int
) -> DataFrame:
    """Map each auxiliary record's ``name`` to a ``capture_id``, following links breadth-first.

    ``n_pending`` is the row count of ``auxiliary``.
    """
    links = F.coalesce("record.concurrent_to", F.array())
    ids = F.explode(F.array_append("links", F.col("name"))).alias("id")
    frontier = responses.select(
        "name", links.alias("links"), F.col("name").alias("capture_id")
    )
    pending = auxiliary_links = auxiliary.select("name", links.alias("links"))
    assignments, n_added = frontier.limit(0), True
    while n_pending and n_added:
        labels = (
            frontier.select("capture_id", ids)
            .groupBy("id")
            .agg(F.min("capture_id").alias("by"))
        )
        matched = skew_join(pending.select("*", ids), labels, "id")
        frontier, n_added = materialize_and_count(
            matched.groupBy("name", "links").agg(F.min("by").alias("capture_id"))
        )
        assignments = assignments.union(frontier)
        n_pending = n_pending - n_added
        pending = auxiliary_links.join(assignments, "name", "left_anti")
    if n_pending:
        fallback_id = F.coalesce(F.array_min("links"), "name")
        assignments = assignments.union(pending.withColumn("capture_id", fallback_id))
    return assignments.drop("links")


def _records_of_type(record_type: str) -> Column:
    """Collect the records of the given type into an array sorted by ``name``."""
    matching = F.when(
        F.col("record.record_type") == record_type, F.struct("name", "record")
    )

    def compare_by_name(a: Column, b: Column) -> Column:
        return F.when(a["name"] < b["name"], -1).otherwise(1)

    return F.array_sort(F.collect_list(matching), compare_by_name)["record"]
