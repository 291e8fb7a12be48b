"""Web archives in the WARC format, compressed with Zstandard and a shared dictionary."""

from wardlake.llm.warc.archives import (
    page_id_of,
    read_archives,
    resolve_revisits,
    write_archives,
)
from wardlake.llm.warc.records import ArchiveError

__all__ = [
    "ArchiveError",
    "page_id_of",
    "read_archives",
    "resolve_revisits",
    "write_archives",
]
