"""Read input files as a stream and run a query until all available files are processed.

Each job stores its checkpoint next to its tables. When restarted with the same output directory,
it resumes after the last processed file, so it can be stopped at any time or run on a schedule.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from lectern.sources.inputs import locate_input
from lectern.sources.scratch import materialize, temporary_tables
from lectern.sources.store import Store
from lectern.sources.tables import INSTANT, Table


@dataclass(frozen=True)
class StreamOptions:
    """Micro-batch size and state retention settings.

    By default there is no watermark: late rows are always processed and state is kept indefinitely.
    Setting ``max_lateness`` (e.g. "7 days") lets jobs that count rows evict older state and drop
    rows that arrive behind the watermark. Jobs with per-video state are not affected.
    """

    files_per_batch: int = 1000
    max_lateness: str | None = None


DEFAULT_OPTIONS = StreamOptions()


def read_stream(
    spark: SparkSession, data_dir: str, table: Table, options: StreamOptions
) -> DataFrame:
    """Stream an input table's files in arrival order, using its declared schema."""
    path, file_format = locate_input(spark, data_dir, table)
    parent_dir, _, name = path.rpartition("/")
    # Use a glob so that the path can be either a single file or a directory.
    stream = spark.readStream.load(
        f"{parent_dir}/{{{name}}}",
        file_format.source,
        table.schema,
        maxFilesPerTrigger=options.files_per_batch,
        **file_format.read_options,
    )
    if options.max_lateness is None:
        return stream
    event_time_col = next(
        field.name for field in table.schema if field.dataType == INSTANT
    )
    return stream.withWatermark(event_time_col, options.max_lateness)


def apply_updates(
    updates: DataFrame,
    store: Store,
    table: Table,
    upsert_batch: Callable[[DataFrame, int], None],
) -> None:
    """Update ``table`` by calling ``upsert_batch`` with each micro-batch's changed rows and ID."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Materialize first so streaming state is updated exactly once, however often the batch is
        # read. This also enables adaptive query execution, which the stream's own session disables.
        with temporary_tables():
            upsert_batch(materialize(batch, store.spark), batch_id)

    _run_until_caught_up(
        updates.writeStream.outputMode("update").foreachBatch(process_batch),
        store,
        table,
    )


def append_rows(stream: DataFrame, store: Store, table: Table) -> DataFrame:
    """Append each row of the stream to a table exactly once, and return the full table."""
    path = f"{store.root}/{table.name}"
    writer = (
        stream.select(table.columns).writeStream.format("parquet").option("path", path)
    )
    _run_until_caught_up(writer, store, table)
    return store.spark.read.schema(table.schema).parquet(path)


def _run_until_caught_up(writer: DataStreamWriter, store: Store, table: Table) -> None:
    checkpoint = f"{store.root}/checkpoints/{table.name}"
    query = writer.trigger(availableNow=True).start(checkpointLocation=checkpoint)
    try:
        query.awaitTermination()
    finally:
        query.stop()
