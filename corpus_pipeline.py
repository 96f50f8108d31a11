"""Pipeline that transforms raw documents into packed training sequences.

Each stage consumes the previous stage's output. All but the last only filter rows, so extra
columns pass through. Each operator documents how it handles null, empty and duplicate rows;
empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from lectern.llm.corpus import read_table, releasing_shuffles
from lectern.llm.decontamination import drop_contaminated
from lectern.llm.exact_dedup import drop_exact_duplicates
from lectern.llm.jobs import read_training_labels, build_training_pieces
from lectern.llm.quality import drop_low_quality, fit_quality_model
from lectern.llm.simhash import drop_near_duplicates
from lectern.sources.scratch import discard, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled data in ``sf_dir``."""
    training_docs = read_table(spark, sf_dir, "documents")
    return drop_low_quality(
        docs, fit_quality_model(training_docs, read_training_labels(spark, sf_dir))
    )


def deduplicate_exactly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences."""
    return drop_exact_duplicates(docs)


def deduplicate_nearly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the benchmark in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks into training sequences."""
    return build_training_pieces(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", deduplicate_exactly),
    ("simhash_near_dedup", deduplicate_nearly),
    ("benchmark_decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed chunks.

    Each stage's output is materialized as Parquet in the shared directory for the next to read.
    """
    docs = read_table(spark, sf_dir, "documents")
    with releasing_shuffles(spark):
        for _, stage in STAGES:
            previous_docs, docs = docs, materialize(stage(spark, docs, sf_dir))
            discard(previous_docs)
    return docs
