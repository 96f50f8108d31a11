"""Pairwise combinations of array elements."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def explode_pairs(
    df: DataFrame, array_col: str, first_col: str, second_col: str
) -> DataFrame:
    """Explode ``array_col`` into one row per pair of an element and a later element.

    Pairs are generated row by row, without a self-join or holding them all in memory.
    """
    later_elements = F.slice(array_col, F.col("_index") + 2, F.size(array_col))
    return (
        df.select("*", F.posexplode(array_col).alias("_index", first_col))
        .withColumn(second_col, F.explode(later_elements))
        .drop("_index", array_col)
    )
