"""A random-access file format for token ids, compressed by byte plane or bit plane.

Ids are split into fixed-size chunks; only the last may be shorter. Each chunk is transposed into
planes, least significant first, that hold one byte or one bit of every id. The high-order planes
have low entropy, so they compress much better separately. All integers are little-endian::

    planes        one zstandard frame per plane per chunk
    chunk index   uint64: the start offset of each frame, then the end offset of the last
    trailer       uint64 ids in the file, uint32 ids per chunk, uint8 bytes per id,
                  uint8 bits per plane, "IDPLANE1"
"""

from __future__ import annotations

import struct
from dataclasses import astuple, dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from zstandard import ZstdCompressor, ZstdDecompressor

_TRAILER, _MAGIC = "<QIBB8s", b"IDPLANE1"


@dataclass(frozen=True)
class PlaneLayout:
    """The on-disk layout of ids. ``plane_bits`` is 8 for byte planes or 1 for bit planes."""

    chunk_ids: int = 65536
    id_bytes: int = 2
    plane_bits: int = 8

    def __post_init__(self):
        if (
            self.chunk_ids < 1
            or self.id_bytes not in (1, 2, 3, 4)
            or self.plane_bits not in (1, 8)
        ):
            raise ValueError(f"Unsupported layout: {self}")

    @property
    def planes(self) -> int:
        """The number of planes per chunk."""
        return 8 * self.id_bytes // self.plane_bits

    def shuffle(self, ids: np.ndarray) -> np.ndarray:
        """Transpose a chunk of ids into an array with one row per plane."""
        planes = ids.astype("<u4").view(np.uint8).reshape(-1, 4).T
        if planes[self.id_bytes :].any():
            raise ValueError(f"An id does not fit into {self.id_bytes} bytes")
        planes = planes[: self.id_bytes]
        if self.plane_bits == 1:
            bits = np.unpackbits(planes, axis=0, bitorder="little")
            planes = np.packbits(bits, axis=1, bitorder="little")
        return np.ascontiguousarray(planes)

    def unshuffle(self, planes: np.ndarray, count: int) -> np.ndarray:
        """Reconstruct a chunk's ``count`` ids from its planes."""
        if self.plane_bits == 1:
            planes = np.unpackbits(planes, axis=1, count=count, bitorder="little")
        shifts = self.plane_bits * np.arange(self.planes, dtype=np.int32)
        return np.bitwise_or.reduce(planes << shifts[:, None])


class PlaneWriter:
    """Streams ids to a file, buffering less than one chunk between appends."""

    def __init__(self, file: pa.NativeFile, layout: PlaneLayout):
        self._file, self._layout = file, layout
        self._compressor = ZstdCompressor(level=1, write_checksum=True)
        self._pending = np.empty(0, np.int32)
        self._frame_bounds = [0]
        self.count = 0

    def append(self, ids: np.ndarray) -> None:
        """Append ids and flush any complete chunks."""
        self.count += len(ids)
        self._pending = np.concatenate([self._pending, ids])
        while len(self._pending) >= self._layout.chunk_ids:
            self._write_chunk()

    def finish(self) -> None:
        """Write the last chunk, the chunk index and the trailer."""
        if len(self._pending):
            self._write_chunk()
        self._file.write(np.array(self._frame_bounds, "<u8").tobytes())
        self._file.write(
            struct.pack(_TRAILER, self.count, *astuple(self._layout), _MAGIC)
        )

    def _write_chunk(self) -> None:
        chunk, self._pending = np.split(self._pending, [self._layout.chunk_ids])
        for plane in self._layout.shuffle(chunk):
            bytes_written = self._file.write(self._compressor.compress(plane))
            self._frame_bounds.append(self._frame_bounds[-1] + bytes_written)


class PlaneReader:
    """Reads arbitrary ranges of ids from a file, decompressing only the chunks they overlap."""

    def __init__(self, file: pa.NativeFile):
        trailer_offset = file.size() - struct.calcsize(_TRAILER)
        trailer = file.read_at(struct.calcsize(_TRAILER), max(trailer_offset, 0))
        if trailer_offset < 0 or not trailer.endswith(_MAGIC):
            raise ValueError("Not a finished file of id planes")
        self.count, *layout, _ = struct.unpack(_TRAILER, trailer)
        self._file = file
        self._layout = PlaneLayout(*layout)
        self._decompressor = ZstdDecompressor()
        num_chunks = -(-self.count // self._layout.chunk_ids)
        index_bytes = 8 * (num_chunks * self._layout.planes + 1)
        index = file.read_at(index_bytes, trailer_offset - index_bytes)
        self._frame_bounds = np.frombuffer(index, "<u8")
        self._held_number, self._held_ids = None, None

    def read(self, start: int, count: int) -> np.ndarray:
        """Read ``count`` ids starting at position ``start``. ``count`` must be at least 1."""
        if not 0 <= start < start + count <= self.count:
            raise IndexError(f"No {count} ids at {start} in a file of {self.count}")
        first_chunk, offset = divmod(start, self._layout.chunk_ids)
        slices = [self._chunk(first_chunk)[offset : offset + count]]
        while count := count - len(slices[-1]):
            slices.append(self._chunk(first_chunk + len(slices))[:count])
        return np.concatenate(slices)

    def _chunk(self, chunk_idx: int) -> np.ndarray:
        if chunk_idx != self._held_number:
            layout = self._layout
            offsets = self._frame_bounds[chunk_idx * layout.planes :][
                : layout.planes + 1
            ].tolist()
            # Fetch all planes in one read, since each read is a request on an object store.
            data = self._file.read_at(offsets[-1] - offsets[0], offsets[0])
            frames = (
                data[start - offsets[0] : end - offsets[0]]
                for start, end in pairwise(offsets)
            )
            planes = [
                np.frombuffer(self._decompressor.decompress(f), np.uint8)
                for f in frames
            ]
            count = min(layout.chunk_ids, self.count - chunk_idx * layout.chunk_ids)
            self._held_number, self._held_ids = chunk_idx, layout.unshuffle(
                np.array(planes), count
            )
        return self._held_ids
