"""Read and write `.warc.zst` files on any file system that Spark supports."""

import re
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wardlake.llm.batches import (
    MAX_SLICE_BYTES,
    MAX_SLICE_ROWS,
    limit_arrow_batch_size,
    split_batches,
)
from wardlake.llm.warc import frames
from wardlake.llm.warc.records import (
    ArchiveError,
    format_record,
    labelled_digest,
    parse_record,
)
from wardlake.operators.joins import skew_join
from wardlake.sources.location import Location
from wardlake.sources.scratch import materialize, materialize_counted, release

SUFFIX = ".warc.zst"
ARCHIVE_BYTES = 32 * 2**20
MAX_RECORD_BYTES = 256 * 2**20

_PAGE_URN = "urn:wardlake:page:"
_UNKNOWN_URL = "about:blank"
_UNSAFE_IN_URL = re.compile(r"[\x00-\x20\x7f<>]")
_SAME_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_SAMPLE_BYTES = 8 * 2**10

_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "stored_bytes": pa.int64(),
        "error": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_status": pa.int32(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)
# Header fields that `read_archives` also exposes as top-level columns.
_HEADER_BY_COLUMN = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}


def read_archives(
    spark: SparkSession,
    input_dir: str,
    strict: bool = True,
    max_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read the `.warc.zst` files under `input_dir`, returning one row per record.

    Each row has the frame location (`archive`, `offset`, `stored_bytes`), the `headers`, the
    `http_status`, the `payload` and its size in `payload_bytes`. Common headers are also exposed as
    columns.

    Checksums, required fields, lengths and digests are validated. A corrupt record, or one larger
    than `max_bytes`, fails the read. If `strict` is False, it instead yields a row with only its
    location and `error`, and reading continues. Empty files and directories produce no rows.

    Each task holds one compressed file (limited to 2 GB by Spark) and a few decoded records in
    memory at a time.
    """

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                yield from _to_record_batches(
                    _parse_archive(path.as_py(), content.as_py(), strict, max_bytes)
                )

    limit_arrow_batch_size(spark)
    options = {"pathGlobFilter": f"*{SUFFIX}", "recursiveFileLookup": True}
    files = spark.read.load(input_dir, "binaryFile", **options)
    records = files.select("path", "content").mapInArrow(
        parse_partition, from_arrow_schema(_RECORD_SCHEMA)
    )
    header_cols = {
        name: F.try_element_at("headers", F.lit(field))
        for name, field in _HEADER_BY_COLUMN.items()
    }
    return records.withColumns(header_cols)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in the `payload` of each revisit record in the output of `read_archives`.

    Revisits are joined to responses from any file on `payload_digest`, because not all crawlers
    write the referenced record id. The payload stays null if there is no digest or no matching
    response. All other rows and columns are unchanged, including duplicates. The join covers only
    revisits and one response per digest, and skewed digests are spread across tasks.
    `records` is scanned several times, so materialize it first.
    """
    join_keys = ["payload_digest"]
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = records.where(is_revisit).drop("payload")
    digests, n_digests = materialize_counted(revisits.select(join_keys).distinct())
    responses = records.where("record_type = 'response'").select(*join_keys, "payload")
    payloads = skew_join(
        responses, digests, join_keys, "left_semi", at_most=n_digests
    ).dropDuplicates(join_keys)
    resolved = skew_join(revisits, payloads, join_keys, "left")
    return records.where(~is_revisit).unionByName(resolved)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    revisit_from_bytes: int = 0,
    captured_at: datetime | None = None,
    dictionary_samples: int = 1_000,
    archive_bytes: int = ARCHIVE_BYTES,
    level: int = 3,
) -> None:
    """Write one WARC record per row of `page_id`, `url` and `html` to a new `output_dir`.

    The payload is the UTF-8 encoded HTML. Identical payloads of at least `revisit_from_bytes` are
    deduplicated: the page with the largest `page_id` is written as a response, and the others as
    revisits that reference it. Finding duplicates shuffles only digests. The compression dictionary
    is trained on prefixes of up to `dictionary_samples` pages and affects only file size.

    Null HTML becomes an empty payload, and payloads are never truncated. A null or empty URL
    becomes `about:blank`, and whitespace in URLs is percent-encoded. Duplicate rows each produce a
    record. A row with a null `page_id` is written as a response and is never referenced. Other
    columns are ignored. Empty input produces a directory with no records.
    """
    limit_arrow_batch_size(pages.sparkSession)
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    captures = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "string(url) AS url",
        "binary(nvl(string(html), '')) AS payload",
    ).withColumn("content", F.unhex(F.sha2("payload", 256)))
    samples = captures.select(
        "page_id", "url", F.substring("payload", 1, _SAMPLE_BYTES)
    )
    dictionary = frames.train_dictionary(
        [_format_capture(date, *sample) for sample in samples.take(dictionary_samples)]
    )

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        compressor = frames.create_compressor(dictionary, level)
        rows = (
            row
            for batch in split_batches(batches, "payload")
            for row in batch.to_pylist()
        )
        record_frames = (
            compressor.compress(_format_capture(date, **row)) for row in rows
        )
        for archive in _join_frames(
            frames.build_dictionary_frame(dictionary), record_frames, archive_bytes
        ):
            yield pa.record_batch({"archive": pa.array([archive], pa.binary())})

    revisits, n_revisits = _find_revisits(captures, revisit_from_bytes)
    annotated = skew_join(
        captures, revisits, ["page_id", "content"], "left", at_most=n_revisits
    )
    _write_files(
        annotated.drop("content").mapInArrow(compress_partition, "archive binary"),
        output_dir,
    )
    release(revisits)


def page_id_of(record_id: Column | str) -> Column:
    """Extract the `page_id` from a record id written by `write_archives`; null for other ids."""
    return F.regexp_extract(record_id, f"^<{_PAGE_URN}(-?[0-9]+)>$", 1).try_cast(
        "bigint"
    )


def _find_revisits(captures: DataFrame, min_bytes: int) -> tuple[DataFrame, int]:
    """Materialize and count the revisits, as rows of `page_id`, `content` and `refers_to`."""
    is_eligible = F.isnotnull("page_id") & (F.length("payload") >= min_bytes)
    digests = materialize(captures.where(is_eligible).select("page_id", "content"))
    responses, n_responses = materialize_counted(
        digests.groupBy("content")
        .agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("first"))
        .where("first < refers_to")
        .drop("first")
    )
    duplicates = skew_join(digests, responses, ["content"], at_most=n_responses)
    revisits = materialize_counted(duplicates.where("page_id < refers_to").distinct())
    release(digests, responses)
    return revisits


def _format_capture(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    refers_to: int | None = None,
) -> bytes:
    digest = labelled_digest(payload)
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": (
            f"<urn:{digest}>" if page_id is None else f"<{_PAGE_URN}{page_id}>"
        ),
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE_IN_URL.sub(
            lambda match: quote(match[0]), url or _UNKNOWN_URL
        ),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    if refers_to is None:
        return format_record(fields, http_headers + payload)
    fields |= {
        "WARC-Profile": _SAME_PAYLOAD_PROFILE,
        "WARC-Refers-To": f"<{_PAGE_URN}{refers_to}>",
    }
    return format_record(fields, http_headers)


def _join_frames(
    header: bytes, record_frames: Iterable[bytes], archive_bytes: int
) -> Iterator[bytes]:
    archive = bytearray(header)
    for frame in record_frames:
        archive += frame
        if len(archive) >= archive_bytes:
            yield bytes(archive)
            archive = bytearray(header)
    if len(archive) > len(header):
        yield bytes(archive)


def _write_files(archives: DataFrame, output_dir: str) -> None:
    """Write each value of the `archive` column to its own file using Spark's commit protocol.

    Spark has no binary file sink, but the text sink writes a value's bytes unchanged. The newline
    it appends becomes the content of a trailing skippable frame.
    """
    padded = F.concat("archive", F.lit(frames.build_padding_header(1))).cast("string")
    archives.select(padded).write.option("maxRecordsPerFile", 1).text(
        output_dir, "none", "\n"
    )
    output_path = Location(archives.sparkSession, output_dir)
    for name in output_path.names("part-*.txt"):
        (output_path / name).move_to(output_path / (name.removesuffix(".txt") + SUFFIX))


def _parse_archive(
    path: str, archive: bytes, strict: bool, max_bytes: int
) -> Iterator[dict]:
    for offset, stored_bytes, content in frames.read_frames(archive, max_bytes):
        location = {"archive": path, "offset": offset, "stored_bytes": stored_bytes}
        try:
            if isinstance(content, ArchiveError):
                raise content
            yield location | parse_record(content)._asdict()
        except ArchiveError as error:
            if strict:
                raise ArchiveError(f"{path} at byte {offset}: {error}") from error
            yield location | {"error": str(error)}


def _to_record_batches(records: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    for record in records:
        rows.append(record)
        batch_bytes += len(record.get("payload") or b"")
        if batch_bytes >= MAX_SLICE_BYTES or len(rows) >= MAX_SLICE_ROWS:
            yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
            rows, batch_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
