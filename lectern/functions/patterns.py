"""Unicode-aware, case-insensitive regex matching for search patterns."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

IGNORE_CASE = "(?iu)"

# Detects patterns that are unsafe for Java's regex engine, which recurses on each repetition of a
# group and can backtrack catastrophically on multiple quantifiers or many alternatives.
BACKTRACKING_RISK_PATTERN = (
    r"\)\s*[*+{]|[*+{][^*+{]*[*+{]|(?:[?|][^?|]*){10}|\(\?[a-zA-Z]*x"
)
SECONDS_PER_TEXT = 2.0
# The backtracking engine unrolls counted quantifiers in memory, so their product is capped too.
UNROLLED_REPEATS = 100_000

# Literal quoting and the comments and canonical-equivalence flags change how the rest is parsed.
_PARSE_MODE_PATTERN = r"\(\?[a-zA-Z]*[xc]|\\Q"
# A plain group around the entire pattern is redundant and can be stripped.
_OUTER_GROUP_PATTERN = r"\A(?:\\b|\^)?\((?:\?:)?(?!\?)([^()\[\]\\]*)\)(?:\\b|\$)?\z"

# Non-literal constructs, in the order they are masked: escapes, character classes, groups nested
# up to two levels, counted quantifiers and optional characters.
_NON_LITERAL_PATTERNS = (
    r"(?s)\\(?:[pPxN]\{[^}]*\}|[pPc].|x..|u....|k<[^>]*>|[0-9]+|.)",
    r"\[\^?+[^\[\]]+\]",
    r"\([^()]*\)",
    r"\([^()]*\)",
    r"(?s)[^|][?*+]*(?:\{[0-9,]*\}[?*+]*)+",
    r"(?s)[^|]\+*[?*][?*+]*",
)


def is_valid_pattern(pattern: Column) -> Column:
    """Return whether the pattern compiles; false for null."""
    match_result = F.try_reflect(
        F.lit("java.util.regex.Pattern"), F.lit("matches"), pattern, F.lit("")
    )
    return pattern.isNotNull() & match_result.isNotNull()


def found_in(pattern: Column, *texts: Column | str) -> Column:
    """Return whether the pattern matches in any text column, searching each separately.

    The pattern must not match ``BACKTRACKING_RISK_PATTERN``.
    """
    case_insensitive_pattern = F.concat(F.lit(IGNORE_CASE), pattern)
    has_match = F.lit(False)
    for text in texts:
        has_match |= F.rlike(text, case_insensitive_pattern)
    return has_match


def safely_found_in(pattern: Column, *texts: Column | str) -> Column:
    """Match like ``found_in``, but accept any pattern and return null if evaluation fails.

    RE2 matches each batch in linear time. Syntax it does not support, such as lookarounds, falls
    back to a non-recursive backtracking engine that times out after ``SECONDS_PER_TEXT``.
    """

    def search(expression: str, values: pa.Array) -> np.ndarray:
        try:
            matches = pc.match_substring_regex(values, expression, ignore_case=True)
            return np.asarray(matches.fill_null(False))
        except pa.ArrowInvalid:
            if (
                math.prod(map(int, regex.findall(r"\{0*([1-9]\d*)", expression)))
                > UNROLLED_REPEATS
            ):
                raise
            compiled = regex.compile(expression, regex.IGNORECASE)
            return np.array(
                [
                    text is not None
                    and bool(compiled.search(text, timeout=SECONDS_PER_TEXT))
                    for text in values.to_pylist()
                ]
            )

    @F.arrow_udf("boolean")
    def match_batch(patterns: pa.Array, fields: pa.Array) -> pa.Array:
        matches, error_mask = np.zeros((2, len(patterns)), bool)
        encoded_patterns = patterns.dictionary_encode()
        for pattern_index, expression in enumerate(
            encoded_patterns.dictionary.to_pylist()
        ):
            row_indices = np.flatnonzero(
                encoded_patterns.indices.to_numpy() == pattern_index
            )
            try:
                for values in fields.take(row_indices).flatten():
                    matches[row_indices] |= search(expression, values)
            except (TimeoutError, RecursionError, ValueError, regex.error):
                error_mask[row_indices] = True
        return pa.array(matches, mask=error_mask)

    return match_batch(pattern, F.struct(*texts))


def quote_pattern(text: str) -> str:
    """Escape the text so that it matches literally in a regex."""
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def fold_case(text: Column | str) -> Column:
    """Case-fold text so that strings that match case-insensitively compare equal."""
    # Lowercasing a dotted capital I adds a combining dot that regex matching would not see.
    return F.upper(F.replace(F.lower(text), F.lit("\N{COMBINING DOT ABOVE}")))


def required_literals(pattern: Column) -> Column:
    """Extract case-folded literals, at least one of which occurs in every match of the pattern.

    Each alternative contributes its longest literal: ``reef|kel+p`` yields REEF and KEL. If no
    literal is guaranteed, the result contains only the empty string, which matches any text.
    """
    masked_pattern = F.regexp_replace(pattern, _OUTER_GROUP_PATTERN, "$1")
    for non_literal in _NON_LITERAL_PATTERNS:
        masked_pattern = F.regexp_replace(masked_pattern, non_literal, ".")

    def get_longest_literal(alternative: Column) -> Column:
        return F.aggregate(
            F.split(alternative, r"[.^$+]"),
            F.lit(""),
            lambda acc, literal: F.when(
                F.length(literal) > F.length(acc), literal
            ).otherwise(acc),
            fold_case,
        )

    is_unsupported = pattern.rlike(_PARSE_MODE_PATTERN) | masked_pattern.rlike(
        r"[\[\](){}?*]"
    )
    literals = F.array_distinct(
        F.transform(F.split(masked_pattern, r"\|"), get_longest_literal)
    )
    needs_fallback = is_unsupported | F.array_contains(literals, "")
    return F.when(needs_fallback, F.array(F.lit(""))).otherwise(literals)
