"""File formats configured for lossless write/read round trips."""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True, eq=False)
class FileFormat:
    """A Spark data source with its read and write options."""

    source: str
    read_options: Mapping[str, object] = field(default_factory=dict)
    write_options: Mapping[str, object] = field(default_factory=dict)

    def read(
        self, spark: SparkSession, path: str, schema: StructType | None
    ) -> DataFrame:
        """Read a file or directory, inferring the schema if none is given."""
        return spark.read.load(path, self.source, schema, **self.read_options)

    def write(self, df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
        """Write a DataFrame to a new directory, failing if the path already exists."""
        df.write.partitionBy(*partition_by).save(
            path, self.source, **self.write_options
        )


def _build_csv_format(escape: str) -> FileFormat:
    dialect = {"header": True, "escape": escape, "charToEscapeQuoteEscaping": escape}
    return FileFormat(
        "csv",
        read_options={
            **dialect,
            "multiLine": True,
            "enforceSchema": False,
            "mode": "FAILFAST",
            # With a null marker no file contains, unquoted empty fields are null and "" is empty.
            "nullValue": uuid.uuid4().hex,
        },
        write_options={
            **dialect,
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        },
    )


# CSV with a header, where embedded quotes are doubled or backslash-escaped respectively. Multiline
# CSV is not splittable (one task per file), so large inputs must arrive as many files.
CSV = _build_csv_format('"')
BACKSLASH_CSV = _build_csv_format("\\")

JSON_LINES = FileFormat(
    "json",
    read_options={"mode": "FAILFAST"},
    write_options={
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "timeZone": "UTC",
        "ignoreNullFields": False,
    },
)

# One JSON array of records per file. Used only for reading.
JSON_ARRAYS = FileFormat("json", read_options={"multiLine": True, "mode": "FAILFAST"})

# Collections are mostly text, which Zstandard compresses much better than the default codec.
PARQUET = FileFormat("parquet", write_options={"compression": "zstd"})
