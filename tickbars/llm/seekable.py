"""Read and write the Zstandard seekable format, with one frame per document.

A file contains the document frames, a skippable frame with their ids, and the standard seek table. The table stores
each frame's compressed size, decompressed size and the low 32 bits of the XXH64 of its content. Any zstd decoder can
decompress the file to the concatenated documents. The seek table lets a reader fetch and verify individual frames.
"""

from struct import calcsize, iter_unpack, pack, unpack

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

# Magic numbers and checksum flag defined by the seekable format.
SEEK_TABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
CHECKSUM_FLAG = 0x80

# A separate skippable-frame magic number identifies the document id frame.
IDS_MAGIC = 0x184D2A50

# Binary layouts, as `struct` format strings.
SKIPPABLE_HEADER = "<II"
ENTRY = "<III"
FOOTER = "<IBI"
DOC_ID = "<?q"


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


class FrameWriter:
    """Appends documents to an open file. The file is incomplete until `finish` returns."""

    def __init__(self, file: pa.NativeFile, level: int = 3):
        self._file = file
        self._compress = zstandard.ZstdCompressor(
            level=level, write_checksum=True
        ).compress
        self._entries = bytearray()
        self._ids = bytearray()
        self.content_bytes = 0

    def add(self, doc_id: int | None, content: bytes) -> None:
        """Write one document as an independently compressed frame."""
        frame = self._compress(content)
        self._file.write(frame)
        self._entries += pack(ENTRY, len(frame), len(content), _checksum(content))
        self._ids += pack(DOC_ID, doc_id is not None, doc_id or 0)
        self.content_bytes += len(content)

    def finish(self) -> None:
        """Write the id frame and the seek table, and close the file."""
        ids_frame = pack(SKIPPABLE_HEADER, IDS_MAGIC, len(self._ids)) + self._ids
        entries = self._entries + pack(ENTRY, len(ids_frame), 0, _checksum(b""))
        seek_table = entries + pack(
            FOOTER, len(entries) // calcsize(ENTRY), CHECKSUM_FLAG, SEEKABLE_MAGIC
        )
        self._file.write(
            ids_frame
            + pack(SKIPPABLE_HEADER, SEEK_TABLE_MAGIC, len(seek_table))
            + seek_table
        )
        self._file.close()


class FrameReader:
    """Provides random access to the documents in an open file. `doc_ids` and `content_offsets` are in frame order."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._decompress = zstandard.ZstdDecompressor().decompress
        footer_offset = file.size() - calcsize(FOOTER)
        n_frames, flags, magic = (
            unpack(FOOTER, file.read_at(calcsize(FOOTER), footer_offset))
            if footer_offset > 0
            else (0, 0, 0)
        )
        if (flags, magic) != (CHECKSUM_FLAG, SEEKABLE_MAGIC):
            raise ValueError("The file does not end in a seek table with checksums.")
        seek_table = file.read_at(
            n_frames * calcsize(ENTRY), footer_offset - n_frames * calcsize(ENTRY)
        )
        compressed_sizes, content_sizes, self._checksums = (
            np.frombuffer(seek_table, "<u4").reshape(-1, 3).T.astype(np.int64)
        )
        self._offsets = np.append(0, np.cumsum(compressed_sizes))
        self.content_offsets = np.append(0, np.cumsum(content_sizes))
        packed_ids = self._stored(n_frames - 1)[calcsize(SKIPPABLE_HEADER) :]
        self.doc_ids = [
            doc_id if has_id else None
            for has_id, doc_id in iter_unpack(DOC_ID, packed_ids)
        ]

    def _stored(self, frame_index: int) -> bytes:
        return self._file.read_at(
            self._offsets[frame_index + 1] - self._offsets[frame_index],
            self._offsets[frame_index],
        )

    def read(self, frame_index: int) -> bytes:
        """Return the decompressed content of one frame. Raises ValueError if the frame is corrupt."""
        try:
            content = self._decompress(self._stored(frame_index))
        except zstandard.ZstdError as error:
            raise ValueError(f"Frame {frame_index} is damaged: {error}") from error
        if _checksum(content) != self._checksums[frame_index]:
            raise ValueError(f"Frame {frame_index} does not match its checksum.")
        return content
