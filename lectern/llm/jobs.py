"""Jobs that run the corpus operators on tables in a data directory with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.llm.corpus import read_table, releasing_shuffles
from lectern.llm.decontamination import benchmark_matches
from lectern.llm.exact_dedup import find_exact_duplicate_groups
from lectern.llm.line_dedup import remove_repeated_lines
from lectern.llm.packing import pack_documents, with_checksums
from lectern.llm.privacy import replace_with_surrogates
from lectern.llm.quality import fit_quality_model, quality_scores
from lectern.llm.quality.classifier import THRESHOLD
from lectern.llm.simhash import near_duplicate_groups
from lectern.llm.substrings import remove_repeated_passages
from lectern.llm.tokens import vocabulary_path
from lectern.llm.warc import (
    assemble_captures,
    page_records,
    read_records,
    with_originals,
    write_archives,
)
from lectern.llm.warc.writing import PAGE_ID_FIELD
from lectern.sources.scratch import new_scratch_path, materialize

PACKING_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
SURROGATE_KEY_SETTING = "spark.lectern.surrogate.secret"
NUM_FOLDS = 5


def documents_without_repeated_passages(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that have a near-duplicate in an earlier document."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long or frequent lines, runs of lines and entire texts, keeping the first."""
    return remove_repeated_lines(read_table(spark, data_dir, "documents"))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document match the benchmark, and which items they match."""
    documents = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    item_ids = F.array_compact(F.col("matches.item_id").cast("array<string>"))
    distinct_item_ids = F.array_sort(F.array_distinct(item_ids))
    return benchmark_matches(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(distinct_item_ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(distinct_item_ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the held-out fold, which is excluded from training."""
    return F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the held-out fold."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and flag the documents held out for evaluation."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_quality_model(documents, read_training_labels(spark, data_dir))
    return quality_scores(documents, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def documents_with_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII and secrets with surrogates, keyed by the session's ``SURROGATE_KEY_SETTING``."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, None)
    return replace_with_surrogates(read_table(spark, data_dir, "documents"), key)


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write pages to WARC files in a new directory, then read them back and list the captures."""
    archive_dir = output_dir or new_scratch_path(spark, "archives")
    metadata_fields = F.flatten("metadata.fields")
    page_id = F.get(
        F.filter(metadata_fields, lambda field: field["name"] == PAGE_ID_FIELD), 0
    )["value"]
    response_fields = ["record_type", "refers_to", "payload_bytes", "payload_digest"]
    with releasing_shuffles(spark):
        write_archives(page_records(read_table(spark, data_dir, "pages")), archive_dir)
        captures_df = materialize(
            assemble_captures(read_records(spark, archive_dir, payloads=False)).select(
                "capture_id",
                page_id.try_cast("long").alias("page_id"),
                F.struct(*[f"response.{name}" for name in response_fields]).alias(
                    "response"
                ),
            )
        )
    resolved_response = F.coalesce("original.response", "response")
    return with_originals(captures_df, "page_id", "response").select(
        "page_id",
        resolved_response["payload_bytes"].alias("payload_bytes"),
        resolved_response["payload_digest"].alias("payload_digest"),
        "response.record_type",
        F.col("original.page_id").alias("refers_to"),
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and near-duplicate group."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def build_training_pieces(documents: DataFrame) -> DataFrame:
    """Pack documents using the production vocabulary and add a checksum to each piece."""
    vocab_path = vocabulary_path(PACKING_VOCABULARY)
    return with_checksums(pack_documents(documents, vocab_path, END_OF_DOCUMENT_ID))


def packing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the position of each document piece in the packed 4,096-token sequences."""
    return build_training_pieces(read_table(spark, data_dir, "documents")).drop("ids")


def exact_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which row is kept from each document's exact-duplicate group, ignoring whitespace."""
    return find_exact_duplicate_groups(read_table(spark, data_dir, "documents"))


CORPUS_JOBS = (
    documents_without_repeated_passages,
    documents_without_repeated_lines,
    contamination_report,
    quality_report,
    documents_with_surrogates,
    archive_pages,
    near_duplicate_report,
    packing_manifest,
    exact_duplicate_report,
)
