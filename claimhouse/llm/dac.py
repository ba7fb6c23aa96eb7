"""A token file format using directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Each token id is encoded as its frequency rank within the file, and that code is split into bytes.
Level 0 stores the lowest byte of every code, level 1 the next byte of those that have one, and so
on. A continuation bitmap per level marks the codes with more bytes, and the number of set bits
before a code is its position on the next level. A rank directory stores that count every 512 bits,
so any token can be accessed with three small reads per level, without decoding its neighbors.

Layout: ``MAGIC``, a four-byte header length, the JSON header, then the sections whose offsets and
types the header lists. All numbers are little-endian.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa

from claimhouse.llm.arrays import lengths_to_offsets
from claimhouse.llm.tokenization import ID_TYPE

MAGIC = b"DAC1"

_CHUNK_BITS = 8
_BITS_PER_RANK = 512
_PREFIX_BYTES = len(MAGIC) + 4


def write_codes(
    stream: pa.NativeFile, token_ids: np.ndarray, doc_ids: pa.Array, offsets: np.ndarray
) -> None:
    """Encode and write ``token_ids``, with ``offsets`` marking the document boundaries."""
    frequencies = np.bincount(token_ids)
    vocabulary = np.argsort(-frequencies, kind="stable")[
        : np.count_nonzero(frequencies)
    ]
    id_to_code = np.zeros(len(frequencies), np.min_scalar_type(len(vocabulary)))
    id_to_code[vocabulary] = np.arange(len(vocabulary))
    sections = {
        "vocabulary": vocabulary.astype(ID_TYPE),
        "doc_ids": doc_ids.fill_null(0).to_numpy().astype("<i8"),
        "lacks_id": doc_ids.is_null().to_numpy(zero_copy_only=False),
        "offsets": offsets.astype("<i8"),
        **dict(_encode_levels(id_to_code[token_ids])),
    }
    section_offsets = lengths_to_offsets(
        [values.nbytes for values in sections.values()]
    ).tolist()
    section_metadata = {
        name: (start, values.dtype.str, len(values))
        for (name, values), start in zip(sections.items(), section_offsets)
    }
    header = json.dumps(section_metadata).encode()
    stream.write(MAGIC + len(header).to_bytes(4, "little") + header)
    for values in sections.values():
        stream.write(values.tobytes())


def _encode_levels(codes: np.ndarray) -> Iterator[tuple[str, np.ndarray]]:
    for level in count():
        yield f"chunks{level}", codes.astype(np.uint8)
        has_next_chunk = codes >= 2**_CHUNK_BITS
        if not has_next_chunk.any():
            return
        bitmap = np.packbits(has_next_chunk, bitorder="little")
        block_starts = np.arange(0, len(bitmap), _BITS_PER_RANK // 8)
        popcounts = np.add.reduceat(
            np.bitwise_count(bitmap), block_starts, dtype=np.int64
        )
        yield f"continues{level}", bitmap
        yield f"ranks{level}", lengths_to_offsets(popcounts).astype("<u4")
        codes = np.compress(has_next_chunk, codes) >> _CHUNK_BITS


class CodeReader:
    """Random-access reader for the tokens in an open DAC file."""

    def __init__(self, file: pa.NativeFile) -> None:
        prefix = file.read_at(_PREFIX_BYTES, 0)
        if not prefix.startswith(MAGIC):
            raise ValueError("This is not a file of directly addressable codes")
        header_size = int.from_bytes(prefix[len(MAGIC) :], "little")
        self._file = file
        self._sections = json.loads(file.read_at(header_size, _PREFIX_BYTES))
        self._body = _PREFIX_BYTES + header_size
        self._vocabulary = self._read("vocabulary")

    def __len__(self) -> int:
        return self._sections["chunks0"][2]

    def __getitem__(self, position: int) -> int:
        return int(self.ids(position, position + 1)[0])

    def documents(self) -> tuple[pa.Array, np.ndarray]:
        """Return the document ids and their token offsets."""
        return pa.array(self._read("doc_ids"), mask=self._read("lacks_id")), self._read(
            "offsets"
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)``."""
        if not 0 <= start <= stop <= len(self):
            raise IndexError(
                f"{start} to {stop} is not within the file's {len(self)} tokens"
            )
        return self._vocabulary[self._codes(0, int(start), int(stop))]

    def _codes(self, level: int, start: int, stop: int) -> np.ndarray:
        codes = self._read(f"chunks{level}", start, stop).astype(np.intp)
        if start == stop or f"continues{level}" not in self._sections:
            return codes
        block, bit_offset = divmod(start, _BITS_PER_RANK)
        bitmap = self._read(
            f"continues{level}", (start - bit_offset) // 8, (stop + 7) // 8
        )
        bits = np.unpackbits(
            bitmap, count=bit_offset + len(codes), bitorder="little"
        ).view(bool)
        rank = int(
            self._read(f"ranks{level}", block, block + 1)[0] + bits[:bit_offset].sum()
        )
        continued_idx = np.flatnonzero(bits[bit_offset:])
        codes[continued_idx] |= (
            self._codes(level + 1, rank, rank + len(continued_idx)) << _CHUNK_BITS
        )
        return codes

    def _read(
        self, section: str, start: int = 0, stop: int | None = None
    ) -> np.ndarray:
        offset, dtype, length = self._sections[section]
        itemsize = np.dtype(dtype).itemsize
        num_bytes = ((length if stop is None else stop) - start) * itemsize
        data = self._file.read_at(num_bytes, self._body + offset + start * itemsize)
        return np.frombuffer(data, dtype)
