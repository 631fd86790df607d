"""Read a byte range of a multi-member gzip file without an index of member offsets."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa

GZIP_WBITS = zlib.MAX_WBITS + 16
# The two gzip ID bytes, followed by the compression method byte for deflate.
GZIP_MAGIC = b"\x1f\x8b\x08"
# Deflate stores incompressible data verbatim, so a nested archive's members can look like top-level ones. Stored
# blocks are at most this size, so a longer chain of valid members cannot be a false positive.
STORED_BLOCK_BYTES = 2**16
# A single member can span the whole file, so its content is streamed in chunks of roughly this size.
CHUNK_BYTES = 2**22

_READ_BYTES = 2**20
_FEED_BYTES = 2**14


class CorruptArchiveError(ValueError):
    """Raised when a gzip member is missing, truncated, corrupt or lacks the expected signature."""


class _GzipMemberReader:
    def __init__(self, file: pa.NativeFile, signature: bytes):
        self.file = file
        self.size = file.size()
        self.signature = signature
        self.base, self.buffer = 0, b""

    def _bytes(self, offset: int, length: int) -> bytes:
        if offset < self.base or min(offset + length, self.size) > self.base + len(
            self.buffer
        ):
            self.base, self.buffer = offset, self.file.read_at(
                min(_READ_BYTES, self.size - offset), offset
            )
        return self.buffer[offset - self.base : offset - self.base + length]

    def member(self, offset: int) -> Iterator[tuple[bytes, int]]:
        """Yield decompressed chunks of the member at ``offset``, each with the file offset read so far.

        Validates the header, signature and checksum. The last chunk is paired with the member's end offset.
        """
        decompressor = zlib.decompressobj(GZIP_WBITS)
        prefix = b""
        content = bytearray()
        end = offset
        try:
            while (
                not decompressor.eof
                and end < self.size
                and self.signature.startswith(prefix)
            ):
                if len(content) >= CHUNK_BYTES:
                    yield bytes(content), end
                    content.clear()
                compressed = self._bytes(end, _FEED_BYTES)
                content += (decompressed := decompressor.decompress(compressed))
                prefix, end = prefix + decompressed[
                    : len(self.signature) - len(prefix)
                ], end + len(compressed)
        except zlib.error as error:
            raise CorruptArchiveError(
                f"The gzip member at byte {offset} is damaged: {error}"
            ) from error
        if not (decompressor.eof and prefix == self.signature):
            raise CorruptArchiveError(f"No whole record starts at byte {offset}.")
        yield bytes(content), end - len(decompressor.unused_data)

    def check_chain(self, offset: int) -> None:
        limit = min(offset + STORED_BLOCK_BYTES, self.size)
        while offset < limit:
            offset = max(end for _, end in self.member(offset))

    def first_member(self, start: int, end: int) -> int | None:
        for window_start in range(start, end, _FEED_BYTES):
            window = self._bytes(
                window_start, min(_FEED_BYTES, end - window_start) + len(GZIP_MAGIC) - 1
            )
            magic_pos = window.find(GZIP_MAGIC)
            while magic_pos >= 0:
                try:
                    self.check_chain(window_start + magic_pos)
                except CorruptArchiveError:
                    magic_pos = window.find(GZIP_MAGIC, magic_pos + 1)
                else:
                    return window_start + magic_pos
        return None


def iter_members_in_range(
    file: pa.NativeFile, start: int, end: int, signature: bytes
) -> Iterator[tuple[int, bytes]]:
    """Yield the offset and content of each member that starts in [``start``, ``end``), even if it extends past ``end``.

    Any offset with the gzip magic bytes is a candidate. It is accepted if it and the following members decompress to
    content starting with ``signature``. A large member is yielded as multiple chunks with the same offset.
    """
    reader = _GzipMemberReader(file, signature)
    offset = reader.first_member(start, end) if start else 0
    if offset is None:
        return
    while offset < end:
        for content, next_offset in reader.member(offset):
            yield offset, content
        offset = next_offset
    # The next range's reader would skip corruption near its start as a false candidate, so detect it here.
    reader.check_chain(offset)
