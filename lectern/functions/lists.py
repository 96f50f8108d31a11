"""Helpers for arrays that may be null or contain null and duplicate elements."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_size_or_zero(values: Column | str) -> Column:
    """Return the array size, or zero for a null array."""
    return F.coalesce(F.array_size(values), F.lit(0))


def count_occurrences(value: Column, values: Column | str) -> Column:
    """Count the occurrences of a non-null value in the array."""
    return (F.size(values) - F.size(F.array_remove(values, value))).cast("long")


def count_equal_pairs(left: Column | str, right: Column | str) -> Column:
    """Count pairs of equal elements, one from each array. Neither array may contain nulls."""
    zero = F.lit(0).cast("long")
    return F.aggregate(
        left, zero, lambda acc, value: acc + count_occurrences(value, right)
    )


def collect_sorted_list(value: Column | str) -> Column:
    """Aggregate a group's non-null values in ascending order, preserving duplicates."""
    return F.sort_array(F.collect_list(value))


def to_sorted_multiset(values: Column | str) -> Column:
    """Return the non-null elements in ascending order, preserving duplicates."""
    return F.sort_array(F.array_compact(values))


def to_sorted_set(values: Column | str) -> Column:
    """Return the distinct non-null elements in ascending order."""
    return F.array_distinct(to_sorted_multiset(values))


def clean_tags(tags: Column | str) -> Column:
    """Trim, lowercase and deduplicate tags, dropping null and empty ones. Never returns null."""
    normalized = F.transform(tags, lambda tag: F.lower(F.trim(tag)))
    return F.coalesce(F.array_remove(to_sorted_set(normalized), ""), F.array())
