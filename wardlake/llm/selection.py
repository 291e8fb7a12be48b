"""Helpers for applying filter results computed on narrow tables to the full documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.operators.joins import skew_join
from wardlake.sources.scratch import materialize_counted


def all_columns(df: DataFrame) -> list[Column]:
    """Return all columns of `df`, quoting their names to handle dots and backticks."""
    return [F.col(f"`{name.replace('`', '``')}`") for name in df.columns]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def semi_join_documents(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose `doc_id` is in `ids`. Small id sets avoid shuffling text."""
    return _join_ids(docs, ids, "left_semi")


def anti_join_documents(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose `doc_id` is null or not in `ids`."""
    return _join_ids(docs, ids, "left_anti")


def _join_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    ids, n_ids = materialize_counted(ids.select("doc_id"))
    return skew_join(docs, ids, ["doc_id"], how, at_most=n_ids).select(
        *all_columns(docs)
    )
