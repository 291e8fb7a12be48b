"""Validate landed CSV exports and map the fifteen expected columns using each file's header."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.payloads import csv_field_count, parse_csv_fields
from wardlake.operators.joins import skew_join
from wardlake.schema import HEADERS
from wardlake.sources import csv_files
from wardlake.sources.scratch import materialize_with_metrics

_BYTE_ORDER_MARK = "\ufeff"


class Exports(NamedTuple):
    """The file count, the `read_headers` output and the accepted files' rows with their `file_id`."""

    files: int
    headers: DataFrame
    rows: DataFrame


def read_exports(spark: SparkSession, folders: str | list[str], escape: str) -> Exports:
    """Read and validate the CSV files under `folders`, mapping columns by each file's header."""
    first_blocks = csv_files.read_lines(spark, folders).where(
        "line_no.file_block_start = 0"
    )
    headers, metrics = materialize_with_metrics(
        read_headers(first_blocks),
        files=F.count("*"),
        width=F.max(F.when(F.col("accepted"), F.array_max("positions"))),
    )
    fields = csv_files.read_fields(
        spark, folders, metrics["width"] or len(HEADERS), escape
    )
    column_positions = headers.where("accepted").select("file_id", "positions")
    accepted_rows = skew_join(
        fields, column_positions, ["file_id"], at_most=metrics["files"]
    ).selectExpr(
        "file_id",
        *[
            f"element_at(fields, positions[{i}]) AS `{name}`"
            for i, name in enumerate(HEADERS)
        ],
    )
    return Exports(metrics["files"], headers, accepted_rows)


def read_headers(lines: DataFrame) -> DataFrame:
    """Parse and validate each file's header from a DataFrame of `file_id`, `line_no` and `line`.

    A file is `accepted` if each expected column occurs exactly once. `positions` holds their
    1-based indexes, with 0 for a missing column. A leading byte order mark is stripped.
    """
    expected = F.lit(list(HEADERS))
    positions = F.transform(
        expected, lambda name: F.array_position("header", name).cast("int")
    )
    matched_count = F.size(
        F.filter("header", lambda name: F.array_contains(expected, name))
    )
    missing_count = F.size(F.array_except(expected, "header"))
    return (
        lines.groupBy("file_id")
        .agg(F.min_by("line", "line_no").alias("line"))
        .select(
            "file_id",
            parse_csv_fields(F.ltrim("line", F.lit(_BYTE_ORDER_MARK))).alias("header"),
        )
        .withColumns(
            {
                "positions": positions,
                "header_columns": F.size("header"),
                "missing_columns": missing_count,
                "extra_columns": F.size("header") - matched_count,
                "accepted": (missing_count == 0) & (matched_count == len(HEADERS)),
            }
        )
    )


def audit_files(lines: DataFrame) -> DataFrame:
    """Report schema drift and the number of blank, short and long lines for each file.

    Lines are pre-aggregated by file and field count, so only the counts are joined to the headers.
    """
    field_count = F.when(F.trim("line") == "", 0).otherwise(csv_field_count("line"))
    line_counts = lines.groupBy("file_id", field_count.alias("width")).count()
    headers = read_headers(lines).drop("positions")
    has_data = F.col("width") > 0
    header_has_data = (
        (F.size("header") > 1) | (F.trim(F.get("header", 0)) != "")
    ).cast("int")

    def count_lines_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return (
        line_counts.join(headers, "file_id")
        .groupBy(*headers.drop("header").columns)
        .agg(
            (count_lines_where(has_data) - F.max(header_has_data)).alias("data_lines"),
            (count_lines_where(~has_data) - F.max(1 - header_has_data)).alias(
                "blank_lines"
            ),
            count_lines_where(has_data & F.expr("width < header_columns")).alias(
                "short_lines"
            ),
            count_lines_where(F.expr("width > header_columns")).alias("long_lines"),
        )
    )
