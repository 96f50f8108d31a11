"""Synchronization of the speaker registry with the speakers credited on talks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.functions.text import credited_names
from lectern.sources.inputs import read_inputs
from lectern.sources.scratch import materialize
from lectern.sources.store import Store
from lectern.sources.tables import SPEAKER_NAMES, TALKS


def build_missing_entries(talks: DataFrame, registry: DataFrame) -> DataFrame:
    """Build an entry, with a talk count, for each credited speaker missing from the registry.

    The id is a hash of the name and all existing ids, so it is deterministic across retries and
    cannot collide with an entry that was added earlier and then renamed.
    """
    existing_ids_hash = registry.agg(F.bit_xor(F.xxhash64("_id"))).scalar()
    new_id = F.sha2(F.concat_ws(":", existing_ids_hash.cast("string"), "speakers"), 224)
    return (
        talks.select(F.explode(credited_names("speakers")).alias("speakers"))
        .groupBy("speakers")
        .agg(F.count("*").alias("talk_count"))
        .join(registry.select("speakers").distinct(), "speakers", "left_anti")
        .select(new_id.alias("_id"), "speakers", "talk_count")
    )


def sync_speaker_names(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add missing credited speakers to the stored registry, and return the new entries.

    The first run seeds ``output_dir`` from the input registry; later runs extend that copy.
    """
    talks, speaker_names = read_inputs(spark, data_dir, TALKS, SPEAKER_NAMES)
    store = Store(spark, output_dir)
    registry = store.read_or_seed(SPEAKER_NAMES, speaker_names)
    new_entries = materialize(build_missing_entries(talks, registry))
    store.replace(SPEAKER_NAMES, registry.unionByName(new_entries.drop("talk_count")))
    return new_entries
