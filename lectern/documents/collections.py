"""Schemas of the collections written by the document jobs."""

from pyspark.sql.types import ArrayType

from lectern.sources.tables import (
    INT,
    LONG,
    SNIPPET,
    SPEAKER_NAMES,
    STATISTICS,
    TALK,
    TEXTS,
    Table,
    build_struct,
)

VIDEO_COUNTS = build_struct(**{f"{name}_yt": LONG for name in STATISTICS.fieldNames()})
TALK_SUMMARY = build_struct("slug", "title", "url", "duration", "publishedAt")
ENRICHED_FIELDS = sorted(TALK_SUMMARY.fieldNames())

CATALOGUE = Table("catalogue", build_struct(*TALK, related=TEXTS))
PLATFORM_CATALOGUE = Table(
    "platform_catalogue",
    build_struct(
        *CATALOGUE.schema,
        "yt_id",
        "yt_title",
        yt_snippet=SNIPPET,
        yt_statistics=STATISTICS,
    ),
)
WATCH_NEXT = Table("watch_next", build_struct(*TALK, watch_next=TALK))
TALK_FULL_DOCUMENTS = Table(
    "talk_full_documents",
    build_struct(
        "slug",
        *[field for field in TALK if field.name != "slug"],
        "yt_id",
        "watch_next",
        statistics=build_struct(*VIDEO_COUNTS, viewCount_site=LONG),
    ),
)

SOLO_SPEAKERS = Table("solo_speakers", SPEAKER_NAMES.schema)
SPEAKER_TALKS = Table(
    "speaker_talks", build_struct("speaker", talks=ArrayType(TALK_SUMMARY))
)
SPEAKER_TALK_PAGES = Table(
    "speaker_talk_pages",
    build_struct("speaker", page_no=INT, talks=ArrayType(TALK_SUMMARY)),
)
SPEAKER_PLATFORM_STATS = Table(
    "speaker_platform_stats",
    build_struct(
        "speaker",
        talks=ArrayType(build_struct(*ENRICHED_FIELDS, yt_statistics=STATISTICS)),
    ),
)
SPEAKER_FULL_DOCUMENTS = Table(
    "speaker_full_documents",
    build_struct(
        "speaker",
        talks=ArrayType(
            build_struct(
                *ENRICHED_FIELDS,
                statistics=build_struct(
                    *build_struct(viewCount_site=LONG), *VIDEO_COUNTS
                ),
            )
        ),
    ),
)
SPEAKER_FULL_PAGES = Table(
    "speaker_full_pages",
    build_struct(
        *build_struct("speaker", page_no=INT), SPEAKER_FULL_DOCUMENTS.schema["talks"]
    ),
)
