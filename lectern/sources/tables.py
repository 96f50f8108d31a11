"""Input table definitions: names, schemas and file formats."""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from lectern.sources.formats import (
    BACKSLASH_CSV,
    CSV,
    JSON_ARRAYS,
    JSON_LINES,
    PARQUET,
    FileFormat,
)

TEXT = StringType()
TEXTS = ArrayType(TEXT)
FLAG = BooleanType()
INT = IntegerType()
LONG = LongType()
INSTANT = TimestampType()

WITHHELD = "withheld"


@dataclass(frozen=True, eq=False)
class Table:
    """A named set of files with a declared schema.

    If ``may_be_wider`` is set, its CSV files may contain extra columns, in any order. If
    ``may_withhold`` is set, a stored version may contain rows that violate the table's constraints.
    These rows are flagged in the ``WITHHELD`` column and filtered out when a job reads the table
    as input.
    """

    name: str
    schema: StructType
    format: FileFormat = PARQUET
    partition_by: tuple[str, ...] = ()
    may_be_wider: bool = False
    may_withhold: bool = False

    @property
    def columns(self) -> list[str]:
        """The column names in schema order."""
        return self.schema.fieldNames()


def build_struct(
    *leading_fields: str | StructField, **typed_fields: DataType
) -> StructType:
    """Build a StructType from existing fields or string column names, followed by typed fields."""
    fields = [
        StructField(field, TEXT) if isinstance(field, str) else field
        for field in leading_fields
    ]
    return StructType(
        fields
        + [StructField(name, data_type) for name, data_type in typed_fields.items()]
    )


SNIPPET = build_struct("publishedAt", "channelId", "title")
STATISTICS = build_struct("viewCount", "commentCount", "likeCount", "favoriteCount")
VIDEO = build_struct("id", snippet=SNIPPET, statistics=STATISTICS)
RESPONSE_ERROR = build_struct(code=INT, message=TEXT)
CHANNEL = build_struct(
    "id", contentDetails=build_struct(relatedPlaylists=build_struct("likes", "uploads"))
)
UPLOAD = build_struct(
    snippet=build_struct(*SNIPPET, resourceId=build_struct("videoId"))
)

LISTED_FIELDS = ("slug", "speakers", "title", "url")
DETAIL_FIELDS = ("description", "duration", "publishedAt")
TALK = build_struct("_id", *LISTED_FIELDS, *DETAIL_FIELDS, tags=TEXTS)

# Raw files delivered by the site. Any value may be null, duplicated or malformed.
TALK_LIST = Table("talk_list", build_struct("id", *LISTED_FIELDS), CSV)
TALK_DETAILS = Table(
    "talk_details", build_struct("id", *DETAIL_FIELDS), CSV, may_be_wider=True
)
TALK_TAGS = Table("talk_tags", build_struct("id", "tag"), BACKSLASH_CSV)
RELATED_VIDEOS = Table(
    "related_videos",
    build_struct("id", "related_id", "slug", "viewedCount"),
    CSV,
    may_be_wider=True,
)
DELIVERED_FILES = (TALK_LIST, TALK_DETAILS, TALK_TAGS, RELATED_VIDEOS)

# Stored collections. Every ``_id`` and every talk slug is unique and non-null.
TALKS = Table("talks", TALK, may_withhold=True)
SPEAKER_NAMES = Table("speaker_names", build_struct("_id", "speakers"))
VIDEO_MATCHES = Table(
    "video_matches",
    build_struct("_id", "slug", "yt_id", "yt_title", score=DoubleType()),
    JSON_ARRAYS,
)
VIDEO_STATS = Table("video_stats", VIDEO)

# Landed responses and requests. Rows with the same value in the first column are exact duplicates.
STATS_RESPONSES = Table(
    "stats_responses",
    build_struct(
        response_id=LONG,
        fetched_at=INSTANT,
        requested_ids=TEXT,
        items=ArrayType(VIDEO),
        error=RESPONSE_ERROR,
    ),
    JSON_LINES,
)
CHANNEL_RESPONSES = Table(
    "channel_responses",
    build_struct(
        response_id=LONG, channel_id=TEXT, fetched_at=INSTANT, items=ArrayType(CHANNEL)
    ),
    JSON_LINES,
)
PLAYLIST_PAGES = Table(
    "playlist_pages",
    build_struct(
        page_id=LONG,
        crawl_id=LONG,
        playlistId=TEXT,
        fetched_at=INSTANT,
        pageToken=TEXT,
        nextPageToken=TEXT,
        items=ArrayType(UPLOAD),
    ),
    JSON_LINES,
)
LOOKUP_REQUESTS = Table(
    "lookup_requests",
    build_struct(
        request_id=LONG,
        requested_at=INSTANT,
        client_id=LONG,
        tool=TEXT,
        argument=TEXT,
        max_rows=INT,
    ),
    JSON_LINES,
)

INPUT_TABLES = (
    *DELIVERED_FILES,
    TALKS,
    SPEAKER_NAMES,
    VIDEO_MATCHES,
    VIDEO_STATS,
    STATS_RESPONSES,
    CHANNEL_RESPONSES,
    PLAYLIST_PAGES,
    LOOKUP_REQUESTS,
)
