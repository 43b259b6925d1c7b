"""Read and write the Zstandard seekable format: independent frames followed by a seek table of sizes and checksums.

The seek table is a skippable frame, so any Zstandard tool can decompress the whole file.
"""

import io
import struct
from typing import BinaryIO

import numpy as np
import zstandard
from xxhash import xxh64_intdigest

from hearthline.llm.words import lengths_to_offsets

# The format's magic numbers and the flag for seek tables with checksums.
SKIPPABLE_MAGIC = 0x184D2A50
SEEK_TABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
CHECKSUM_FLAG = 0x80

# Struct formats: header (magic, size), entry (compressed size, decompressed size, checksum), footer (frame count, flags, magic).
SKIPPABLE_HEADER = "<II"
TABLE_ENTRY = "<III"
TABLE_FOOTER = "<IBI"


def _checksum(content: bytes) -> int:
    return xxh64_intdigest(content) & 0xFFFFFFFF


class FrameWriter:
    """Appends frames to a stream. Call ``finish`` to complete the file."""

    def __init__(self, stream: BinaryIO, level: int = 3):
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries: list[bytes] = []

    def add(self, content: bytes) -> None:
        self._write(self._compressor.compress(content), content)

    def finish(self, metadata: bytes) -> None:
        """Write ``metadata`` as a skippable frame, followed by the seek table."""
        self._write(
            struct.pack(SKIPPABLE_HEADER, SKIPPABLE_MAGIC, len(metadata)) + metadata,
            b"",
        )
        seek_table = b"".join(self._entries) + struct.pack(
            TABLE_FOOTER, len(self._entries), CHECKSUM_FLAG, SEEKABLE_MAGIC
        )
        self._stream.write(
            struct.pack(SKIPPABLE_HEADER, SEEK_TABLE_MAGIC, len(seek_table))
            + seek_table
        )

    def _write(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._entries.append(
            struct.pack(TABLE_ENTRY, len(frame), len(content), _checksum(content))
        )


class FrameReader:
    """Reads individual frames from a file written by ``FrameWriter``. Raises ``ValueError`` on corrupt data."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        footer_start = stream.seek(0, io.SEEK_END) - struct.calcsize(TABLE_FOOTER)
        n_frames, flags, magic = struct.unpack(
            TABLE_FOOTER, self._read(footer_start, stream.tell())
        )
        if (flags, magic) != (CHECKSUM_FLAG, SEEKABLE_MAGIC):
            raise ValueError("the file does not end in a seek table with checksums")
        seek_table = self._read(
            footer_start - n_frames * struct.calcsize(TABLE_ENTRY), footer_start
        )
        compressed_sizes, decompressed_sizes, self._checksums = (
            np.frombuffer(seek_table, "<u4").reshape(n_frames, 3).T
        )
        self._frame_starts = lengths_to_offsets(compressed_sizes)
        self.content_starts = lengths_to_offsets(decompressed_sizes)
        self.metadata = self._frame(n_frames - 1)[struct.calcsize(SKIPPABLE_HEADER) :]

    def __getitem__(self, number: int) -> bytes:
        try:
            content = self._decompressor.decompress(self._frame(number))
        except zstandard.ZstdError as error:
            raise ValueError(f"frame {number} is damaged") from error
        if _checksum(content) != self._checksums[number]:
            raise ValueError(f"frame {number} is damaged: its checksum differs")
        return content

    def _frame(self, number: int) -> bytes:
        return self._read(*self._frame_starts[number : number + 2].tolist())

    def _read(self, start: int, stop: int) -> bytes:
        if start < 0:
            raise ValueError("the file is too short for its seek table")
        self._stream.seek(start)
        return self._stream.read(stop - start)
