"""Parsing and validation of admission messages, for both streaming and batch DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.functions.payloads import parse_json_object
from wardlake.schema import FIELDS, HEADERS
from wardlake.silver import cleaning

MALFORMED = "malformed"


def parse_messages(messages_df: DataFrame) -> DataFrame:
    """Add `well_formed` and the fifteen raw columns, which are null for a malformed payload."""
    parsed_df = messages_df.withColumn(
        "_fields", F.explode(F.array(parse_json_object("payload", HEADERS)))
    )
    return parsed_df.selectExpr(
        *messages_df.columns,
        "_fields IS NOT NULL AS well_formed",
        *[f"_fields.`{field.header}` AS {field.raw_name}" for field in FIELDS],
    )


def validate_messages(messages_df: DataFrame) -> DataFrame:
    """Parse messages and set `reason` and `bad_column` for those that fail validation."""
    return cleaning.with_rejection_reason(parse_messages(messages_df)).withColumns(
        {
            "reason": F.expr(f"if(well_formed, reason, '{MALFORMED}')"),
            "bad_column": F.expr("if(well_formed, bad_column, NULL)"),
        }
    )
