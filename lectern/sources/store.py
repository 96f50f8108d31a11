"""Versioned collections that are replaced atomically, so readers never see a partial write.

Each write creates a new directory ``<root>/<collection>/v<number>`` and commits it by adding a
manifest. Readers use the highest version with a manifest, so a failed job leaves the previous
version current. Old versions are never deleted: their readers are unaffected, and a job can read
the collection that it replaces. Concurrent writes to the same collection are not supported.
"""

import json
import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from lectern.sources import folders
from lectern.sources.scratch import new_scratch_path
from lectern.sources.tables import Table

MANIFEST = "_manifest.json"

log = logging.getLogger(__name__)


class Store:
    """Versioned collections under one output directory, which defaults to a new scratch path."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or new_scratch_path(spark, "output")

    def path(self, table: Table, version: int) -> str:
        """Return the directory of the given version of a collection."""
        return f"{self.root}/{table.name}/v{version:06d}"

    def current_path(self, table: Table) -> str | None:
        """Return the directory of the latest committed version, or ``None`` if there is none."""
        for version in reversed(self._versions(table)):
            path = self.path(table, version)
            if folders.exists(self.spark, f"{path}/{MANIFEST}"):
                return path
        return None

    def read(self, table: Table) -> DataFrame:
        """Read the current version with the declared schema."""
        path = self.current_path(table)
        if path is None:
            raise FileNotFoundError(
                f"{self.root} holds no collection named {table.name}"
            )
        return table.format.read(self.spark, path, table.schema).select(table.columns)

    def read_or_seed(self, table: Table, seed: DataFrame) -> DataFrame:
        """Read the current version, initializing the collection from ``seed`` if there is none."""
        return (
            self.read(table) if self.current_path(table) else self.replace(table, seed)
        )

    def manifest(self, table: Table) -> dict:
        """Return the current version's manifest, or an empty dict if there is none."""
        path = self.current_path(table)
        return (
            json.loads(folders.read_text(self.spark, f"{path}/{MANIFEST}"))
            if path
            else {}
        )

    def is_built_from(self, table: Table, fingerprints: Mapping[str, str]) -> bool:
        """Return whether the current version was built from inputs with exactly these fingerprints."""
        return self.manifest(table).get("built_from") == fingerprints

    def replace(
        self,
        table: Table,
        df: DataFrame,
        report: DataFrame | None = None,
        built_from: Mapping[str, object] | None = None,
    ) -> DataFrame:
        """Write ``df`` as a new version of the collection and return the stored data.

        ``report`` is a single row of run metrics, which is logged and saved in the manifest.
        ``built_from`` records the input fingerprints so that runs can resume.
        """
        metrics = report.first().asDict() if report is not None else {}
        version = max(self._versions(table), default=0) + 1
        path = self.path(table, version)
        table.format.write(df.select(table.columns), path, table.partition_by)
        manifest = {
            "version": version,
            "format": table.format.source,
            "report": metrics,
            "built_from": dict(built_from or {}),
        }
        folders.write_text_atomically(
            self.spark, f"{path}/{MANIFEST}", json.dumps(manifest)
        )
        log.info("Stored %s %s", path, metrics or "")
        return self.read(table)

    def _versions(self, table: Table) -> list[int]:
        names = folders.list_children(self.spark, f"{self.root}/{table.name}")
        return sorted(
            int(name[1:]) for name in names if name[0] == "v" and name[1:].isdigit()
        )
