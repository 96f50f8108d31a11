"""The eight document jobs and the entry point that runs them.

Each job writes its collection under ``output_dir`` and returns the stored result. Rerunning a job
overwrites its collection. Upstream collections are rebuilt first if they are missing or stale.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.documents import collections, speakers, talks
from lectern.functions.text import is_blank
from lectern.functions.values import or_zero
from lectern.plans.resumable import Job, run_jobs
from lectern.sources.store import Store
from lectern.sources.tables import (
    DELIVERED_FILES,
    RELATED_VIDEOS,
    SPEAKER_NAMES,
    TALKS,
    VIDEO_MATCHES,
    VIDEO_STATS,
)

ALL = "all"


def _count_listed_rows(talk_list: DataFrame, *_: DataFrame) -> DataFrame:
    return talk_list.agg(
        F.count("*").alias("total_rows"), F.count("id").alias("rows_with_id")
    )


def _count_rejected_names(register: DataFrame, *_: DataFrame) -> DataFrame:
    return register.agg(F.count_if(is_blank("speakers")).alias("rejected_names"))


BUILD_CATALOGUE = Job(
    "build_catalogue",
    collections.CATALOGUE,
    DELIVERED_FILES,
    talks.catalogue,
    _count_listed_rows,
)
ATTACH_PLATFORM_DATA = Job(
    "attach_platform_data",
    collections.PLATFORM_CATALOGUE,
    [BUILD_CATALOGUE, VIDEO_MATCHES, VIDEO_STATS],
    talks.with_platform_data,
)
WATCH_NEXT = Job("watch_next", collections.WATCH_NEXT, [TALKS], talks.with_watch_next)
SOLO_SPEAKERS = Job(
    "solo_speakers", collections.SOLO_SPEAKERS, [SPEAKER_NAMES], speakers.solo_entries
)
SPEAKER_TALKS = Job(
    "speaker_talks",
    collections.SPEAKER_TALKS,
    [SPEAKER_NAMES, TALKS],
    speakers.talk_lists,
    _count_rejected_names,
)
SPEAKER_PLATFORM_STATS = Job(
    "speaker_platform_stats",
    collections.SPEAKER_PLATFORM_STATS,
    [SPEAKER_TALKS, ATTACH_PLATFORM_DATA],
    speakers.with_video_statistics,
)
SPEAKER_FULL_DOCUMENTS = Job(
    "speaker_full_documents",
    collections.SPEAKER_FULL_DOCUMENTS,
    [SPEAKER_TALKS, ATTACH_PLATFORM_DATA, RELATED_VIDEOS],
    speakers.full_speakers,
    lambda _, platform, related_videos: talks.count_unparseable_values(
        platform, related_videos
    ),
)
TALK_FULL_DOCUMENTS = Job(
    "talk_full_documents",
    collections.TALK_FULL_DOCUMENTS,
    [ATTACH_PLATFORM_DATA, WATCH_NEXT, RELATED_VIDEOS],
    talks.full_talks,
    lambda platform, _, related_videos: talks.count_unparseable_values(
        platform, related_videos
    ),
)
DOCUMENT_JOBS = (
    BUILD_CATALOGUE,
    ATTACH_PLATFORM_DATA,
    WATCH_NEXT,
    SOLO_SPEAKERS,
    SPEAKER_TALKS,
    SPEAKER_PLATFORM_STATS,
    SPEAKER_FULL_DOCUMENTS,
    TALK_FULL_DOCUMENTS,
)
SPEAKER_TALK_PAGES = Job(
    "speaker_talk_pages",
    collections.SPEAKER_TALK_PAGES,
    [SPEAKER_NAMES, TALKS],
    speakers.talk_pages,
    _count_rejected_names,
)
SPEAKER_FULL_PAGES = Job(
    "speaker_full_pages",
    collections.SPEAKER_FULL_PAGES,
    [SPEAKER_TALK_PAGES, ATTACH_PLATFORM_DATA, RELATED_VIDEOS],
    speakers.full_speakers,
    SPEAKER_FULL_DOCUMENTS.report,
)


def rebuild_all_collections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, job: str = ALL
) -> DataFrame:
    """Run all document jobs, or the named one, and report document counts per job.

    To resume an interrupted run, rerun with the same directories; completed jobs are skipped.
    """
    jobs = [candidate for candidate in DOCUMENT_JOBS if job in (ALL, candidate.name)]
    if not jobs:
        valid_names = ", ".join(candidate.name for candidate in DOCUMENT_JOBS)
        raise ValueError(f"Unknown job {job!r}; choose {ALL} or one of {valid_names}")
    store = Store(spark, output_dir)
    run_jobs(spark, data_dir, store, jobs)
    counts = [
        _count_documents(job_spec.name, store.read(job_spec.collection))
        for job_spec in jobs
    ]
    return reduce(DataFrame.unionByName, counts)


def build_catalogue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the four source files into one document per talk, with tags and related IDs."""
    return _run_job(spark, data_dir, output_dir, BUILD_CATALOGUE)


def attach_platform_data(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich each catalogue talk with its matched video, including snippet and raw statistics."""
    return _run_job(spark, data_dir, output_dir, ATTACH_PLATFORM_DATA)


def watch_next(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Embed a watch-next recommendation in each talk, chosen by highest tag overlap."""
    return _run_job(spark, data_dir, output_dir, WATCH_NEXT)


def solo_speakers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Filter the speaker registry to single-speaker entries, excluding joint credits."""
    return _run_job(spark, data_dir, output_dir, SOLO_SPEAKERS)


def speaker_talks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """For each registered speaker, list the talks whose credit contains their name."""
    return _run_job(spark, data_dir, output_dir, SPEAKER_TALKS)


def speaker_talk_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Paginate each speaker's talks, 50 per page, to limit row size."""
    return _run_job(spark, data_dir, output_dir, SPEAKER_TALK_PAGES)


def speaker_platform_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add raw video statistics to each talk nested in the speaker documents."""
    return _run_job(spark, data_dir, output_dir, SPEAKER_PLATFORM_STATS)


def speaker_full_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build speaker documents for serving, with numeric site and video counts for each talk."""
    return _run_job(spark, data_dir, output_dir, SPEAKER_FULL_DOCUMENTS)


def speaker_full_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build 50-talk speaker pages for serving, without materializing unpaginated documents."""
    return _run_job(spark, data_dir, output_dir, SPEAKER_FULL_PAGES)


def talk_full_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build talk documents for serving, with video ID, watch-next slug, site and video counts."""
    return _run_job(spark, data_dir, output_dir, TALK_FULL_DOCUMENTS)


def _run_job(
    spark: SparkSession, data_dir: str, output_dir: str | None, job: Job
) -> DataFrame:
    store = Store(spark, output_dir)
    run_jobs(spark, data_dir, store, [job], redo=True)
    return store.read(job.collection)


def _count_documents(job_name: str, documents: DataFrame) -> DataFrame:
    talk_count = (
        or_zero(F.sum(F.size("talks"))) if "talks" in documents.columns else F.lit(None)
    )
    return documents.agg(
        F.lit(job_name).alias("job"),
        F.count("*").alias("documents"),
        talk_count.cast("long").alias("nested_talks"),
    )
