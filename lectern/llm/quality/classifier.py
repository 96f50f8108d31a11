"""Train the attention model on a bounded sample and use it to score full documents.

A score depends only on the text. Null text is treated as empty and scored normally, as are rows
with a null or duplicate ``doc_id``. Empty input produces an empty result, and other columns do
not affect scoring.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, StructType

from lectern.llm.arrays import binary_array, list_array, iter_text_blocks
from lectern.llm.corpus import (
    select_exact,
    restore_columns,
    nest_extra_columns,
    select_texts,
)
from lectern.llm.quality.attention import AttentionModel, fit
from lectern.llm.quality.passages import NUM_FEATURES, extract_passage_features
from lectern.sources.scratch import discard, materialize

MAX_DOCUMENTS = 8_000
MAX_PASSAGES = 80_000
THRESHOLD = 0.3
_BLOCK_BYTES = 1 << 20


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_documents: int = MAX_DOCUMENTS,
    max_passages: int = MAX_PASSAGES,
) -> AttentionModel:
    """Train a text classifier on a 0/1 column of ``labels``, joined to documents on ``doc_id``.

    Whole documents are sampled by a hash of their ID, up to ``max_documents`` documents and
    ``max_passages`` passages in total (20 MB by default). Null labels and labels with no matching
    document are ignored, and multiple labels for one ID are averaged. If there are no labels, the
    model scores every text 0.5.
    """

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            features, counts = extract_passage_features(block["text"])
            packed = binary_array(counts * NUM_FEATURES, features.astype("<f2").ravel())
            yield pa.record_batch(
                [block["lot"], block["label"], counts, packed],
                names=["lot", "label", "passages", "features"],
            )

    texts = select_texts(documents)
    sampled_labels = (
        select_exact(labels, "doc_id", label_col)
        .dropna()
        .groupBy("doc_id")
        .agg(F.avg(F.col(label_col).cast("double")).alias("label"))
        .join(texts.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_documents)
    )
    labelled = texts.join(F.broadcast(sampled_labels), "doc_id")
    featurized = materialize(
        labelled.select(
            F.xxhash64("doc_id", "text").alias("lot"), "label", "text"
        ).mapInArrow(
            featurize_batches, "lot long, label double, passages long, features binary"
        )
    )
    passage_counts = (
        featurized.select("lot", "passages")
        .filter(F.col("passages") <= max_passages)
        .distinct()
    )
    sample_keys = (
        passage_counts.orderBy("lot")
        .limit(max_documents)
        .withColumn("so_far", F.sum("passages").over(Window.orderBy("lot")))
        .filter(F.col("so_far") <= max_passages)
    )
    sample = (
        featurized.join(F.broadcast(sample_keys), "lot", "left_semi")
        .dropDuplicates(["lot"])
        .toArrow()
    )
    discard(featurized)
    sample = sample.sort_by("lot")
    features = np.frombuffer(b"".join(sample["features"].to_pylist()), "<f2").reshape(
        -1, NUM_FEATURES
    )
    return fit(
        features, sample["passages"].to_numpy(), sample["label"].to_numpy().astype("f4")
    )


def quality_scores(documents: DataFrame, model: AttentionModel) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` in [0, 1] and per-passage ``attention`` weights."""
    return _score_documents(select_texts(documents), model, ["doc_id"])


def drop_low_quality(
    documents: DataFrame, model: AttentionModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return documents that score at least ``threshold``, preserving all columns."""
    scored = _score_documents(nest_extra_columns(documents), model, ["text", "others"])
    return restore_columns(scored.filter(F.col("score") >= threshold), documents)


def _score_documents(
    df: DataFrame, model: AttentionModel, passthrough_cols: list[str]
) -> DataFrame:
    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            features, counts = extract_passage_features(block["text"])
            attention = model.attend(features, counts)
            outputs = [
                attention.scores.astype(np.float64),
                list_array(counts, attention.shares),
            ]
            yield pa.record_batch(
                [*block.select(passthrough_cols).columns, *outputs],
                names=[*passthrough_cols, "score", "attention"],
            )

    schema = StructType([df.schema[name] for name in passthrough_cols]).add(
        "score", "double"
    )
    return df.mapInArrow(score_batches, schema.add("attention", ArrayType(FloatType())))
