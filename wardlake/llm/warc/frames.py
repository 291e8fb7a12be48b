"""Frame-level I/O for `.warc.zst` files (IIPC, "Zstandard Compression for WARC Files 1.0").

A file may start with a skippable frame containing an optionally compressed dictionary. Each record
is stored in its own Zstandard frame, which allows random access by offset. Any other skippable
frames between records are ignored.
"""

import struct
from collections.abc import Iterator, Sequence

import zstandard

from wardlake.llm.warc.records import ArchiveError

_FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
_DICTIONARY_MAGIC = b"\x37\xa4\x30\xec"
_SKIPPABLE_MAGIC_RANGE = range(0x184D2A50, 0x184D2A60)
_DICTIONARY_FRAME_MAGIC = 0x184D2A5D
_SKIPPABLE_HEADER, _HEADER_BYTES = "<II", 8

_DICTIONARY_BYTES = 110 * 2**10
_MAX_DICTIONARY_BYTES = 32 * 2**20

# Decompress in small chunks so that no single chunk can expand beyond 32 MB.
_READ_CHUNK_BYTES = 2**10


def train_dictionary(samples: Sequence[bytes]) -> bytes:
    """Train a compression dictionary, returning empty bytes if there are too few samples."""
    dict_size = min(_DICTIONARY_BYTES, sum(map(len, samples)) // 10)
    try:
        return zstandard.train_dictionary(
            dict_size, list(samples), k=1024, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def create_compressor(dictionary: bytes, level: int) -> zstandard.ZstdCompressor:
    """Create a compressor whose frames carry the required size, checksum and dictionary ID."""
    dict_data = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(
        level, dict_data, write_checksum=True, write_content_size=True
    )


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build the leading skippable frame with the compressed dictionary, if there is one."""
    if not dictionary:
        return b""
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(dictionary)
    return (
        struct.pack(_SKIPPABLE_HEADER, _DICTIONARY_FRAME_MAGIC, len(compressed))
        + compressed
    )


def build_padding_header(size: int) -> bytes:
    """Build a skippable frame header that tells readers to skip the next `size` bytes."""
    return struct.pack(_SKIPPABLE_HEADER, _SKIPPABLE_MAGIC_RANGE[0], size)


def read_frames(
    archive: bytes, max_bytes: int
) -> Iterator[tuple[int, int, bytes | ArchiveError]]:
    """Yield the offset, compressed length and decompressed content of each record frame.

    If a frame is corrupt or decompresses to more than `max_bytes`, its error is yielded in place
    of the content and reading resumes at the next frame.
    """
    try:
        decompressor, offset = _load_dictionary(archive)
    except ArchiveError as error:
        yield 0, len(archive), error
        return
    while offset < len(archive):
        try:
            end = _skippable_frame_end(archive, offset)
            if end == offset:
                content, end = _decompress_frame(
                    decompressor, archive, offset, max_bytes
                )
                yield offset, end - offset, content
        except ArchiveError as error:
            next_offset = archive.find(_FRAME_MAGIC, offset + 1)
            end = len(archive) if next_offset < 0 else next_offset
            yield offset, end - offset, error
        offset = end


def _load_dictionary(archive: bytes) -> tuple[zstandard.ZstdDecompressor, int]:
    """Return a decompressor using the file's dictionary, if any, and the records' start offset."""
    if not archive.startswith(struct.pack("<I", _DICTIONARY_FRAME_MAGIC)):
        return zstandard.ZstdDecompressor(), 0
    end = _skippable_frame_end(archive, 0)
    dictionary = archive[_HEADER_BYTES:end]
    if dictionary.startswith(_FRAME_MAGIC):
        dictionary, _ = _decompress_frame(
            zstandard.ZstdDecompressor(), dictionary, 0, _MAX_DICTIONARY_BYTES
        )
    if not dictionary.startswith(_DICTIONARY_MAGIC):
        raise ArchiveError("the leading frame holds no Zstandard dictionary")
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary)), end


def _skippable_frame_end(archive: bytes, offset: int) -> int:
    """Return the end offset of the skippable frame at `offset`, or `offset` if there is none."""
    header = archive[offset : offset + _HEADER_BYTES]
    magic, size = struct.unpack(_SKIPPABLE_HEADER, header.ljust(_HEADER_BYTES, b"\0"))
    if magic not in _SKIPPABLE_MAGIC_RANGE:
        return offset
    if (end := offset + _HEADER_BYTES + size) > len(archive):
        raise ArchiveError("a skippable frame is cut off")
    return end


def _decompress_frame(
    decompressor: zstandard.ZstdDecompressor,
    archive: bytes,
    offset: int,
    max_bytes: int,
) -> tuple[bytes, int]:
    """Decompress the frame at `offset` and return its content and end offset."""
    if not archive.startswith(_FRAME_MAGIC, offset):
        raise ArchiveError("no Zstandard frame starts here")
    content = bytearray()
    try:
        stream = decompressor.decompressobj()
        while not stream.eof:
            if not (chunk := archive[offset : offset + _READ_CHUNK_BYTES]):
                raise ArchiveError("the frame is cut off")
            content += stream.decompress(chunk)
            offset += len(chunk)
            if len(content) > max_bytes:
                raise ArchiveError(f"the frame holds more than {max_bytes} bytes")
    except zstandard.ZstdError as error:
        raise ArchiveError(f"the frame cannot be decoded: {error}") from error
    return bytes(content), offset - len(stream.unused_data)
