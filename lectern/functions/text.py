"""Column functions for tokenizing text and for parsing and normalizing personal names."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[\p{L}\p{Nd}]+"
WORD_CHARACTER = r"[\p{L}\p{Nd}_]"

# Delimiter between names in a credit: a comma, a plus sign or the whole word "and". Java lookbehind
# counts UTF-16 code units, so it needs {1,2} to match letters outside the Basic Multilingual Plane.
NAME_SEPARATOR = rf",|\+|(?<!{WORD_CHARACTER}{{1,2}})and(?!{WORD_CHARACTER})"

# Maps accented lowercase Latin letters to their unaccented base letters.
_BASE_LETTERS = {
    letter: parts[0]
    for letter in map(chr, (*range(0xC0, 0x250), *range(0x1E00, 0x1F00)))
    if letter.islower() and len(parts := unicodedata.normalize("NFD", letter)) > 1
}


def is_blank(text: Column | str) -> Column:
    """Return whether the text is null, empty or contains only spaces."""
    return F.coalesce(F.trim(text), F.lit("")) == ""


def words(*texts: Column | str) -> Column:
    """Split the texts into lowercase alphanumeric tokens, preserving order and duplicates."""
    return F.regexp_extract_all(F.lower(F.concat_ws(" ", *texts)), F.lit(WORD), 0)


def credited_names(credit: Column | str, separator: str = NAME_SEPARATOR) -> Column:
    """Split a credit into distinct, trimmed, non-empty names, sorted in ascending order."""
    names = F.transform(F.split(credit, separator), lambda raw_name: F.trim(raw_name))
    return F.sort_array(F.array_distinct(F.array_remove(names, "")))


def normalize_name(name: Column | str) -> Column:
    """Lowercase and trim the name, and collapse consecutive spaces."""
    return F.regexp_replace(F.trim(F.lower(name)), " +", " ")


def bare_name(name: Column | str) -> Column:
    """Normalize the name and strip accents, handling precomposed letters and combining marks."""
    accented = "".join(_BASE_LETTERS)
    unaccented = "".join(_BASE_LETTERS.values())
    return F.translate(
        F.regexp_replace(normalize_name(name), r"[\u0300-\u036F]", ""),
        accented,
        unaccented,
    )
