"""Train/test split of the talks by publication year."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.functions.values import as_date

FIRST_TEST_YEAR = 2023


def split_by_year(talks: DataFrame, first_new_year: int) -> tuple[DataFrame, DataFrame]:
    """Split talks into train (before ``first_new_year``) and test sets, dropping undated talks."""
    year = F.year(as_date("publishedAt"))
    return talks.filter(year < first_new_year), talks.filter(year >= first_new_year)
