"""Filtering and deduplication of the lookup service's request log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GET_TALK = "get_talk"
SEARCH_BY_TAG = "search_by_tag"
SEARCH_BY_SPEAKER = "search_by_speaker"
SEARCH_BY_KEYWORD = "search_by_keyword"
SEARCH_TOOLS = (SEARCH_BY_TAG, SEARCH_BY_SPEAKER, SEARCH_BY_KEYWORD)


def filter_by_tools(requests: DataFrame, *tools: str) -> DataFrame:
    """Return the requests for the given tools, including duplicates."""
    return requests.filter(F.col("tool").isin(*tools))


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Drop duplicate requests. The key includes event time so a watermark can expire stream state."""
    return requests.dropDuplicates(["request_id", "requested_at"])


def get_talk_requests(requests: DataFrame) -> DataFrame:
    """Return deduplicated ``get_talk`` requests with the requested ``slug``, which may be unknown."""
    return deduplicate_requests(filter_by_tools(requests, GET_TALK)).withColumnRenamed(
        "argument", "slug"
    )
