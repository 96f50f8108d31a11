"""Replace entity mentions in text with surrogates, preserving the original formatting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.llm.corpus import document_key, select_texts
from lectern.llm.privacy.entities import (
    GROUPED_ENTITY_TYPES,
    NAME_ENTITY_TYPES,
    has_mentions,
    canonicalize_entity,
    extract_mentions,
    parse_mention,
    build_mention_pattern,
)
from lectern.llm.privacy.surrogates import (
    assign_surrogates,
    split_characters,
    in_case_of,
)
from lectern.operators.joins import skew_join
from lectern.sources.scratch import discard, materialize, materialize_and_measure


def replace_with_surrogates(documents: DataFrame, key: str | None = None) -> DataFrame:
    """Replace names, addresses, numbers and secrets with realistic synthetic values.

    A surrogate preserves the entity type, script, case and grouping of its mention and the gender
    of a listed given name or gendered surname, and has valid check digits. Across the corpus, all
    variants of an entity get the same surrogate, and distinct entities get distinct ones. No
    surrogate collides with a real value in the corpus, except for given names, which are permuted.

    The result is deterministic for a given ``key`` and corpus. The key is exposed in query plans,
    so keep those as private as the corpus. It defaults to a digest of all mentions.

    Returns for each row ``doc_id``, the new ``text``, ``n_replaced`` and the ``kinds`` replaced,
    in order. Texts without mentions, including null and empty ones, are unchanged. Rows with null
    or duplicate ids are processed normally, other columns are ignored, and empty input produces
    empty output.
    """
    texts = select_texts(documents)
    has_pii = has_mentions(F.col("text"))
    pii_texts = materialize(texts.filter(has_pii).withColumn("key", document_key()))
    body = F.substr("mention", F.length("lead") + 1)
    mentions, digest = materialize_and_measure(
        pii_texts.select(
            "key",
            F.posexplode(extract_mentions(F.col("text"))).alias("number", "mention"),
        )
        .select("*", F.inline(F.array(parse_mention(F.col("mention")))))
        .withColumn("value", canonicalize_entity(F.col("kind"), body)),
        F.sum(F.xxhash64("key", "mention").cast("decimal(38)")),
    )
    surrogates = assign_surrogates(
        mentions.select("kind", "value").distinct(), key or str(digest)
    )
    formatted = F.concat(
        "lead", _match_original_format(F.col("kind"), body, F.col("surrogate"))
    )
    name = F.when(F.col("kind").isin(NAME_ENTITY_TYPES), F.col("mention"))
    replacement = F.struct(
        "number", "kind", name.alias("name"), formatted.alias("written")
    )
    replacements = materialize(
        skew_join(mentions, surrogates, ["kind", "value"])
        .groupBy("key")
        .agg(F.sort_array(F.collect_set(replacement)).alias("found"))
    )
    discard(mentions)

    unchanged_spans = F.split(
        "text", build_mention_pattern(F.array_compact("found.name"))
    )
    new_text = _interleave_strings(unchanged_spans, F.col("found.written"))
    kinds = F.coalesce("found.kind", F.array().cast("array<string>"))
    # Only texts with mentions are shuffled; the rest are rescanned from the source.
    joined = skew_join(pii_texts, replacements, "key", "left")
    return joined.unionByName(texts.filter(~has_pii), allowMissingColumns=True).select(
        "doc_id",
        F.when(F.col("found").isNull(), F.col("text"))
        .otherwise(new_text)
        .alias("text"),
        F.size(kinds).cast("long").alias("n_replaced"),
        kinds.alias("kinds"),
    )


def _match_original_format(kind: Column, body: Column, surrogate: Column) -> Column:
    with_separators = _interleave_strings(
        F.split(body, r"\p{Alnum}"), split_characters(surrogate)
    )
    case_matched = F.array_join(
        F.zip_with(split_characters(body), split_characters(surrogate), in_case_of), ""
    )
    return (
        F.when(kind == "secret", surrogate)
        .when(kind.isin(GROUPED_ENTITY_TYPES), with_separators)
        .otherwise(in_case_of(body, case_matched))
    )


def _interleave_strings(left: Column, right: Column) -> Column:
    """Interleave two string arrays and concatenate the result."""
    return F.array_join(F.zip_with(left, right, lambda a, b: F.concat_ws("", a, b)), "")
