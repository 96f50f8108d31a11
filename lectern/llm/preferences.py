"""Format conversation pairs for preference training.

The common prefix of the chosen and rejected conversations is the prompt, which is rendered and
tokenized once. The remaining turns on each side are a completion, masked so that only assistant
tokens contribute to the loss. A pair that fits in one output row is grouped in a single shuffle.
The turns of longer pairs are aligned as narrow rows, so that no task holds all of them.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lectern.llm.arrays import interleave, list_array, sizes_to_offsets, iter_slices
from lectern.llm.corpus import select_exact, text_or_empty
from lectern.llm.tokens import (
    fastest_encoder,
    get_or_create_per_worker,
    broadcast_vocabulary,
)
from lectern.operators.joins import skew_join
from lectern.operators.ranking import ordered_scan
from lectern.sources.scratch import discard, materialize, materialize_and_count

TURNS_PER_ROW = 512
SIDES = ("chosen", "rejected")
_SECTIONS = ("prompt", *SIDES)
_BLOCK_BYTES = 2 << 20


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``opening``, role, newline, text, ``closing``, newline. Defaults to ChatML.

    Each of the two markers is a single special token, added to the vocabulary if missing.
    """

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    trained_role: str = "assistant"
    missing_role: str = "user"


def format_preferences(
    turns: DataFrame,
    vocabulary_file: str,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = TURNS_PER_ROW,
) -> DataFrame:
    """Build training examples from rows of ``pair_id``, ``side``, ``turn``, ``role`` and ``text``.

    Returns for each pair the rendered ``prompt``, ``chosen`` and ``rejected``, their token ids,
    ``prompt_turns``, and a loss mask per completion that is 1 on the text and closing marker of
    the trained role. ``status`` is ``ok``, ``identical`` if the sides never diverge, or
    ``no_reply`` if a completion has nothing to train on. A pair longer than ``turns_per_row``
    turns is split across rows; concatenate them in ``part`` order to reconstruct it.

    Turns are deduplicated and ordered by ``turn``, nulls last, with ties broken by content hash.
    A null text is treated as empty, a null role defaults to the template's ``missing_role``, and
    a null ``pair_id`` is a valid key. Rows whose side is not in ``SIDES`` and other columns are
    ignored. A marker inside a text is tokenized as plain text. Empty input produces empty output.
    """
    role = F.coalesce("role", F.lit(template.missing_role))
    messages = (
        select_exact(turns, "pair_id", "side", "turn", "role", "text")
        .filter(F.col("side").isin(*SIDES))
        .select(
            F.struct("pair_id").alias("pair"),
            "side",
            F.struct(F.col("turn").isNull().alias("unnumbered"), "turn").alias("turn"),
            F.struct(role.alias("role"), text_or_empty().alias("text")).alias("said"),
        )
    )
    max_side_rows = F.greatest(*[F.count_if(F.col("side") == side) for side in SIDES])
    pair_sizes = messages.groupBy("pair").agg(max_side_rows.alias("rows"))
    long_pairs, num_long_pairs = materialize_and_count(
        pair_sizes.filter(F.col("rows") > turns_per_row)
    )
    if num_long_pairs:
        short_df, long_df = (
            skew_join(messages, long_pairs, "pair", how) for how in ("anti", "semi")
        )
        parts = _group_turns_by_pair(short_df, template).unionByName(
            _group_turns_in_chunks(long_df, template, turns_per_row)
        )
    else:
        discard(long_pairs)
        parts = _group_turns_by_pair(messages, template)
    return _encoded(parts, vocabulary_file, template)


def _group_turns_by_pair(messages: DataFrame, template: ChatTemplate) -> DataFrame:
    """Return one row per pair, with an array of turns for each section."""

    def sort_turns(side: str) -> Column:
        keyed = F.transform(
            side, lambda x: F.struct(x.turn, _digest(x.said), x.said.alias("said"))
        )
        return F.sort_array(keyed)["said"]

    turn_by_side = {
        side: F.when(F.col("side") == side, F.struct("turn", "said")) for side in SIDES
    }
    # 1-based position of the first differing turn, or 0 if the sides are identical.
    first_mismatch = F.array_position(
        F.zip_with(*SIDES, lambda a, b: a.eqNullSafe(b)), False
    )
    diverges = F.col("fork") > 0
    prompt_turns = F.col("prompt_turns")
    completions = {
        f"turns_of_{side}": F.slice(side, prompt_turns + 1, F.size(side))
        for side in SIDES
    }
    has_reply = [
        F.array_contains(f"{name}.role", template.trained_role) for name in completions
    ]
    status = (
        F.when(~diverges, "identical")
        .when(has_reply[0] & has_reply[1], "ok")
        .otherwise("no_reply")
    )
    return (
        messages.groupBy("pair.pair_id")
        .agg(*[F.collect_set(turn).alias(side) for side, turn in turn_by_side.items()])
        .withColumns({side: sort_turns(side) for side in SIDES})
        .withColumn("fork", first_mismatch)
        .withColumn(
            "prompt_turns",
            F.when(diverges, F.col("fork") - 1).otherwise(F.size(SIDES[0])),
        )
        .withColumns(completions)
        .select(
            "pair_id",
            F.lit(0).cast("long").alias("part"),
            status.alias("status"),
            prompt_turns,
            F.slice(SIDES[0], 1, prompt_turns).alias("turns_of_prompt"),
            *completions,
        )
    )


def _group_turns_in_chunks(
    messages: DataFrame, template: ChatTemplate, turns_per_row: int
) -> DataFrame:
    """Group pairs of any length into one row per ``turns_per_row`` positions.

    The output columns match those of ``_group_turns_by_pair``.
    """
    messages = messages.withColumn("content", _digest(F.col("said")))
    join_keys = ["pair", "side", "turn", "content"]
    is_trained_role = (F.col("said.role") == template.trained_role).alias("trained")
    assignments = _assign_sections(
        messages.select(*join_keys, is_trained_role).distinct()
    )
    assignments = assignments.withColumn(
        "part", F.floor(F.col("position") / turns_per_row)
    )

    def collect_turns(section: str) -> Column:
        turn = F.when(F.col("section") == section, F.struct("position", "said"))
        return F.sort_array(F.collect_set(turn))["said"].alias(f"turns_of_{section}")

    return (
        skew_join(messages, assignments, join_keys)
        .groupBy("pair.pair_id", "part", "status", "prompt_turns")
        .agg(*map(collect_turns, _SECTIONS))
    )


def _digest(message: Column) -> Column:
    return F.unhex(F.sha2(F.concat(F.sha2(message.role, 256), message.text), 256))


def _assign_sections(turn_metadata: DataFrame) -> DataFrame:
    """Add each turn's ``position`` and ``section``, keeping only the chosen side's prompt turns."""
    numbered = ordered_scan(
        turn_metadata, ["pair", "side"], ["turn", "content"], {"number": F.lit(1)}
    )
    numbered = materialize(numbered.withColumn("position", F.col("number") - 1))
    aligned = numbered.groupBy("pair", "position").agg(
        ((F.count("*") == 2) & (F.min("content") == F.max("content"))).alias("common"),
        *[
            F.bool_or(F.col("trained") & (F.col("side") == side)).alias(side)
            for side in SIDES
        ],
    )
    first_mismatch = F.min(F.when(~F.col("common"), F.col("position")))
    has_reply = [
        F.max(F.when(F.col(side), F.col("position"))) >= first_mismatch
        for side in SIDES
    ]
    status = F.when(first_mismatch.isNull(), "identical").when(
        has_reply[0] & has_reply[1], "ok"
    )
    pair_summaries = aligned.groupBy("pair").agg(
        status.otherwise("no_reply").alias("status"),
        F.coalesce(first_mismatch, F.count("*")).alias("prompt_turns"),
    )
    in_prompt = F.col("position") < F.col("prompt_turns")
    return (
        skew_join(numbered, pair_summaries, "pair")
        .filter(~in_prompt | (F.col("side") == SIDES[0]))
        .withColumn("section", F.when(in_prompt, "prompt").otherwise(F.col("side")))
    )


def _encoded(
    parts: DataFrame, vocabulary_file: str, template: ChatTemplate
) -> DataFrame:
    vocabulary = broadcast_vocabulary(parts.sparkSession, vocabulary_file)
    passthrough_columns = [*parts.drop("turns").columns, *_SECTIONS]

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoder = get_or_create_per_worker(
                vocabulary, partial(_TurnEncoder, template)
            )
            for row_slice in iter_slices(batch["bytes"].to_numpy(), _BLOCK_BYTES):
                encoded = batch[row_slice].select(passthrough_columns)
                for section in _SECTIONS:
                    ids, mask = encoder.ids_and_mask(
                        batch[row_slice][f"turns_of_{section}"]
                    )
                    encoded = encoded.append_column(f"{section}_ids", ids)
                    if section in SIDES:
                        encoded = encoded.append_column(f"{section}_mask", mask)
                yield encoded

    def render_section(section: str) -> Column:
        opening = F.lit(template.opening)
        closing = F.lit(f"{template.closing}\n")
        rendered_turns = F.transform(
            f"turns_of_{section}",
            lambda turn: F.concat(opening, turn.role, F.lit("\n"), turn.text, closing),
        )
        return F.array_join(rendered_turns, "")

    sections = parts.withColumns(
        {section: render_section(section) for section in _SECTIONS}
    )
    sections = sections.withColumn("bytes", sum(map(F.octet_length, _SECTIONS)))
    return sections.mapInArrow(
        encode_batches,
        f"{sections.select(passthrough_columns).schema.toDDL()}, prompt_ids array<int>, "
        + ", ".join(
            f"{side}_ids array<int>, {side}_mask array<tinyint>" for side in SIDES
        ),
    )


class _TurnEncoder:
    """Encodes each turn's header, text and suffix separately, so no token spans a mask boundary."""

    def __init__(self, template: ChatTemplate, tokenizer: Tokenizer):
        markers = [template.opening, template.closing]
        tokenizer.add_special_tokens(markers)
        tokenizer.encode_special_tokens = True
        self._markers = [tokenizer.token_to_id(marker) for marker in markers]
        self._trained_role = template.trained_role
        self._encoder = fastest_encoder(tokenizer)

    def ids_and_mask(
        self, conversations: pa.ListArray
    ) -> tuple[pa.ListArray, pa.ListArray]:
        """Return the token ids and loss mask for each list of turns."""
        turns = conversations.flatten()
        headers = pc.binary_join_element_wise(turns.field("role"), "\n", "")
        segments = pa.concat_arrays(
            [headers, turns.field("text"), pa.repeat("\n", len(turns))]
        )
        segment_order = np.arange(len(segments)).reshape(3, -1).T.ravel()
        ids, sizes = self._encoder.encode(segments.take(segment_order))

        starts = sizes_to_offsets(sizes)[:-1]
        marker_positions = interleave(starts[::3], starts[2::3])
        ids = np.insert(
            ids, marker_positions, np.tile(self._markers, len(turns))
        ).astype(np.int32)
        sizes += np.tile([1, 1, 0], len(turns))
        segment_mask = np.zeros(len(segments), np.int8)
        segment_mask[1::3] = pc.equal(turns.field("role"), self._trained_role)
        conversation_offsets = 3 * sizes_to_offsets(
            conversations.value_lengths().to_numpy()
        )
        token_counts = np.diff(sizes_to_offsets(sizes)[conversation_offsets])
        return list_array(token_counts, ids), list_array(
            token_counts, segment_mask.repeat(sizes)
        )
