"""Resumable pipelines of jobs that exchange data through stored collections.

Each collection's manifest records the versions of its sources. A job is up to date if its
collection was built from the current versions, so no separate progress tracking is needed.
"""

import logging
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from lectern.sources.inputs import (
    compute_input_fingerprint,
    read_input,
    require_columns,
)
from lectern.sources.store import Store
from lectern.sources.tables import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True, eq=False)
class Job:
    """A job that builds ``collection`` from input tables and upstream jobs' collections.

    ``build`` and ``report`` each take one DataFrame per entry in ``reads``.
    """

    name: str
    collection: Table
    reads: Sequence["Table | Job"]
    build: Callable[..., DataFrame]
    report: Callable[..., DataFrame] | None = None

    @property
    def prerequisites(self) -> list["Job"]:
        """The upstream jobs whose collections this job reads."""
        return [source for source in self.reads if isinstance(source, Job)]


def run_jobs(
    spark: SparkSession,
    data_dir: str,
    store: Store,
    jobs: Sequence[Job],
    redo: bool = False,
) -> None:
    """Bring the collections of ``jobs`` and their upstream dependencies up to date.

    All inputs are validated before anything is written. Up-to-date jobs are skipped, but ``redo``
    forces those listed in ``jobs`` to rerun. Independent jobs run concurrently.
    """
    sorted_jobs = _sort_topologically(jobs)
    inputs = {
        source
        for job in sorted_jobs
        for source in job.reads
        if isinstance(source, Table)
    }
    versions: dict[Table | Job, Future[str]] = {}

    def validate_and_fingerprint(table: Table) -> str:
        require_columns(spark, data_dir, table)
        return compute_input_fingerprint(spark, data_dir, table)

    def read_source(source: Table | Job) -> DataFrame:
        if isinstance(source, Job):
            return store.read(source.collection)
        return read_input(spark, data_dir, source)

    def run_job(job: Job) -> str:
        source_versions = {
            source.name: versions[source].result() for source in job.reads
        }
        if store.is_built_from(job.collection, source_versions) and not (
            redo and job in jobs
        ):
            log.info("%s is up to date", job.name)
        else:
            source_dfs = [read_source(source) for source in job.reads]
            report = job.report(*source_dfs) if job.report else None
            store.replace(
                job.collection, job.build(*source_dfs), report, source_versions
            )
        return store.current_path(job.collection)

    with ThreadPoolExecutor(len(inputs) + len(sorted_jobs)) as pool:
        for table in inputs:
            versions[table] = pool.submit(
                inheritable_thread_target(spark)(validate_and_fingerprint), table
            )
        for table in inputs:
            versions[table].result()
        for job in sorted_jobs:
            versions[job] = pool.submit(inheritable_thread_target(spark)(run_job), job)
    for job in sorted_jobs:
        versions[job].result()


def _sort_topologically(jobs: Iterable[Job]) -> list[Job]:
    """Return the jobs and their transitive dependencies, deduplicated and in dependency order."""
    chains = ((*_sort_topologically(job.prerequisites), job) for job in jobs)
    return list(dict.fromkeys(job for chain in chains for job in chain))
