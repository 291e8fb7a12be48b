"""CSV I/O for landed exports, whose headers vary by file, and for lossless data exchange."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Escape character that exports use for quotes inside a quoted field.
ESCAPE = "\\"

# Doubled quotes, no trimming and a fixed line separator let strings round-trip unchanged.
_LOSSLESS_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_FEWEST_LINES_PER_FILE = 5_000
_MOST_LINES_PER_FILE = 500_000


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read the files under `path` as `file_id` (the file path), `line_no` and `line`.

    `line_no` is a sort key within each file rather than a sequential number, so that a large file
    can be read by multiple tasks.
    """
    sort_key = F.struct("_metadata.file_block_start", F.monotonically_increasing_id())
    return spark.read.text(path, recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file_id"),
        sort_key.alias("line_no"),
        F.col("value").alias("line"),
    )


def read_fields(
    spark: SparkSession, path: str | list[str], num_fields: int, escape: str = ESCAPE
) -> DataFrame:
    """Read data rows under `path` as `file_id` and an array of their first `num_fields` fields.

    Spark would apply one header to all files, so fields are read by position. The schema has one
    extra column: with column pruning, the parser pads short rows and truncates long ones instead
    of passing them through its much slower malformed-record handling.
    """
    columns = [f"field_{index}" for index in range(num_fields + 1)]
    schema = ", ".join(f"{name} string" for name in columns)
    csv_df = spark.read.csv(
        path, schema, header=True, escape=escape, recursiveFileLookup=True
    )
    return csv_df.select(
        F.col("_metadata.file_path").alias("file_id"),
        F.array(*columns[:num_fields]).alias("fields"),
    )


def unpack_lines(
    lines_df: DataFrame, path: str, lines_per_file: int | None = None
) -> None:
    """Write an archive of `file_id`, `line_no` and `line` back to CSV files in a new directory.

    Large files are split into chunks, each starting with the header, to parallelize the write.
    The chunk size defaults to half the lines per core, clamped to the file size limits. Lines
    containing only tabs or control characters are quoted, or Spark would skip them as blank.
    """
    if lines_per_file is None:
        target_lines = lines_df.count() // (
            2 * lines_df.sparkSession.sparkContext.defaultParallelism
        )
        lines_per_file = min(
            max(target_lines, _FEWEST_LINES_PER_FILE), _MOST_LINES_PER_FILE
        )
    needs_quoting = F.col("line").rlike(r"\A *+[\x00-\x1f][\x00-\x20]*+\z")
    lines_df = lines_df.select(
        "file_id",
        F.floor(F.col("line_no") / lines_per_file).alias("piece"),
        "line_no",
        F.when(needs_quoting, F.format_string('"%s"', "line"))
        .otherwise(F.col("line"))
        .alias("line"),
    )
    chunk_headers_df = (
        lines_df.groupBy("file_id")
        .agg(
            F.min(F.struct("line_no", "line")).alias("header"),
            F.array_remove(F.collect_set("piece"), F.min("piece")).alias(
                "later_pieces"
            ),
        )
        .select("file_id", F.explode("later_pieces").alias("piece"), "header.*")
    )
    (
        lines_df.unionByName(chunk_headers_df)
        .repartition("file_id", "piece")
        .sortWithinPartitions("file_id", "piece", "line_no")
        .drop("line_no")
        .write.partitionBy("file_id", "piece")
        .text(path)
    )


def write_lossless(df: DataFrame, path: str) -> None:
    """Write string columns to a new CSV directory that `read_lossless` reads back unchanged.

    Values may contain line breaks, which makes files unsplittable, so rows per file are capped.
    """
    df.write.options(
        **_LOSSLESS_CSV_OPTIONS, maxRecordsPerFile=_MOST_LINES_PER_FILE
    ).csv(path)


def read_lossless(spark: SparkSession, path: str) -> DataFrame:
    """Read `write_lossless` output as string columns named by the header.

    Empty strings become null. The read fails if headers differ between files.
    """
    return spark.read.options(
        **_LOSSLESS_CSV_OPTIONS, multiLine="true", enforceSchema="false"
    ).csv(path)
