"""Column expressions for parsing CSV lines and JSON messages."""

import json
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a comma and the next field: an optional quoted part (\" escapes a quote), then plain text.
_CSV_FIELD_PATTERN = r',((?:"(?:[^"\\]++|\\.)*+")?+[^,]*+)'

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}
_END_SENTINEL = uuid4().hex


def csv_field_count(line: Column | str) -> Column:
    """Count the fields in a CSV line, including empty ones."""
    return F.regexp_count(F.concat(F.lit(","), line), F.lit(_CSV_FIELD_PATTERN))


def parse_csv_fields(line: Column | str) -> Column:
    """Split a CSV line with any number of fields into an array of unquoted strings."""

    def unquote(field: Column) -> Column:
        unquoted = F.regexp_replace(field, r'\A"|"\z|\\(?=".)', "")
        return F.when(field.like('"%"'), unquoted).otherwise(field)

    return F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_FIELD_PATTERN)),
        unquote,
    )


def parse_json_object(payload: Column | str, field_names: Sequence[str]) -> Column:
    """Parse JSON fields into a struct of strings; null unless the payload is exactly one object.

    `from_json` stops at the first closing brace and would accept `{} junk`. To detect trailing
    content, the payload is wrapped in a two-element array ending in a random sentinel that senders
    cannot guess. The payload is valid only if the parser reaches the sentinel without an error.
    """
    fields_ddl = ", ".join(f"`{name}`: string" for name in field_names)
    sentinel = json.dumps({field_names[0]: _END_SENTINEL})
    wrapped = F.concat(F.lit('{"items":['), payload, F.lit(f",{sentinel}]}}"))
    parsed = F.from_json(
        wrapped,
        f"items array<struct<{fields_ddl}>>, unparsed string",
        _STRICT_JSON_OPTIONS,
    )

    def extract_valid_payload(result: Column) -> Column:
        items = result["items"]
        ends_with_sentinel = (F.size(items) == 2) & (
            F.get(items, 1)[field_names[0]] == _END_SENTINEL
        )
        return F.when(result["unparsed"].isNull() & ends_with_sentinel, F.get(items, 0))

    return F.get(F.transform(F.array(parsed), extract_valid_payload), 0)
