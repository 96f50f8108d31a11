"""A stored collection that supports streaming upserts by key, one micro-batch at a time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.operators.joins import skew_join
from lectern.operators.ranking import last_per_group
from lectern.sources.formats import FileFormat
from lectern.sources.store import Store
from lectern.sources.tables import FLAG, LONG, Table, build_struct

MAX_DELTA_LAYERS = 8
NUM_BUCKETS = 4096
# Rows are sorted by bucket, so a bucket filter lets Parquet skip the pages of other buckets.
SMALL_PAGE_PARQUET = FileFormat(
    "parquet", write_options={"parquet.page.row.count.limit": 1000}
)


def compute_bucket(key: str) -> Column:
    """Return the hash bucket of a key column."""
    return F.pmod(F.xxhash64(key), F.lit(NUM_BUCKETS))


def build_bucket_filter(key: str, df: DataFrame) -> Column:
    """Build a ``bucket`` predicate that matches the buckets of the keys in ``df``."""
    buckets = df.agg(F.collect_set(compute_bucket(key))).first()[0]
    return F.expr(f"bucket IN ({', '.join(map(str, [-1, *buckets]))})")


class KeyedTable:
    """A merge-on-read table that supports inserts, updates and deletes by key.

    Each batch writes only its changes as a new delta layer, and readers take the latest row per
    key. Whenever ``max_layers`` layers reach the same compaction level, they are compacted into
    one, so a row is rewritten only a logarithmic number of times. Layers are bucketed by the first
    key column.
    """

    def __init__(
        self,
        store: Store,
        table: Table,
        keys: Sequence[str],
        max_layers: int = MAX_DELTA_LAYERS,
    ):
        self._store = store
        self._columns = table.columns
        self._keys = keys
        self._max_layers = max(max_layers, 2)
        layer_schema = build_struct(
            *table.schema, batch_id=LONG, withdrawn=FLAG, bucket=LONG
        )
        self._layer = Table(table.name, layer_schema, SMALL_PAGE_PARQUET)

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Apply a batch with at most one change per key; ``withdrawn`` marks a row as a tombstone.

        Reapplying the last batch is a no-op, so Spark can safely replay it after a restart.
        """
        last_batch_id = self._last_batch_id()
        if batch_id < last_batch_id:
            raise ValueError(
                f"{self._layer.name} is ahead of the checkpoint of its stream"
            )
        if batch_id == last_batch_id:
            return
        if "withdrawn" not in changes.columns:
            changes = changes.withColumn("withdrawn", F.lit(False))
        metadata = {
            "batch_id": F.lit(batch_id).cast("long"),
            "bucket": compute_bucket(self._keys[0]),
        }
        changes = changes.withColumns(metadata).select(self._layer.columns)

        layers, to_compact, level = self._stack(), [], 0
        while (
            len(same_level := [x for x in layers if x["folds"] == level]) + 1
            >= self._max_layers
        ):
            layers, to_compact, level = (
                layers[: -len(same_level)],
                to_compact + same_level,
                level + 1,
            )
        if to_compact:
            changes = last_per_group(
                changes.union(self._rows_of(to_compact)), self._keys, ["batch_id"]
            )
        if not layers:
            changes = changes.filter("NOT withdrawn")
        built_from = {"batch_id": batch_id, "folds": level, "below": layers}
        self._store.replace(
            self._layer, changes.sortWithinPartitions("bucket"), None, built_from
        )

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        return self.current(self._rows_of(self._stack()))

    def rows_sharing(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows that match ``keys_df`` on the first key column."""
        key = self._keys[0]
        return self.current(
            skew_join(self.near(keys_df), keys_df.select(key), key, "left_semi")
        )

    def near(self, keys_df: DataFrame) -> DataFrame:
        """Read the buckets of the keys in ``keys_df``, including superseded rows and tombstones."""
        layers = self._stack()
        stored_df = self._rows_of(layers)
        return (
            stored_df.filter(build_bucket_filter(self._keys[0], keys_df))
            if layers
            else stored_df
        )

    def current(self, stored_df: DataFrame) -> DataFrame:
        """Deduplicate ``stored_df`` to the latest row per key, then drop tombstones."""
        latest_df = last_per_group(stored_df, self._keys, ["batch_id"])
        return latest_df.filter("NOT withdrawn").select(self._columns)

    def _last_batch_id(self) -> int:
        manifest = self._store.manifest(self._layer)
        return manifest["built_from"]["batch_id"] if manifest else -1

    def _stack(self) -> list[dict]:
        """Return each layer's ``version`` and compaction level (``folds``), oldest first."""
        if not (manifest := self._store.manifest(self._layer)):
            return []
        latest_layer = {
            "version": manifest["version"],
            "folds": manifest["built_from"]["folds"],
        }
        return [*manifest["built_from"]["below"], latest_layer]

    def _rows_of(self, layers: list[dict]) -> DataFrame:
        paths = [self._store.path(self._layer, layer["version"]) for layer in layers]
        return self._store.spark.read.schema(self._layer.schema).parquet(*paths)
