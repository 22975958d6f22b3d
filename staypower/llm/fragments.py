"""Tokenize each distinct word once instead of at every occurrence.

Texts are split into *fragments* at byte boundaries that no token spans. The token IDs of a text are then the
concatenated token IDs of its fragments.
"""

import os
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa

from staypower.llm.tasks import lengths_to_offsets

TOKEN_ID_DTYPE = np.dtype("<u4")
BATCH_BYTES = 1 << 22

# Together these limit the cache to about 100 MB per Python worker.
_MAX_CACHE_ENTRIES = 400_000
_MAX_CACHED_FRAGMENT_BYTES = 40


def read_vocabulary_file(path: str) -> bytes:
    """Read a tokenizer file on the driver. Relative paths are resolved against $TOKENIZER_DIR, if set."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_bytes()


@dataclass(frozen=True)
class Fragments:
    """Dictionary-encoded texts: `codes` indexes the `distinct` fragments, and `bounds` holds text offsets in `codes`."""

    distinct: list[bytes]
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes], split_table: np.ndarray) -> Self:
        """Split the texts between adjacent bytes a and b wherever `split_table[a, b]` is true."""
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_offsets = lengths_to_offsets(map(len, texts))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = split_table.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        ).dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        return cls(
            distinct, encoded.indices.to_numpy(), np.searchsorted(offsets, text_offsets)
        )

    def look_up(self, cache: dict, compute: Callable[[list[bytes]], Iterable]) -> list:
        """Return a value per distinct fragment, computing only cache misses and caching only short fragments."""
        while len(cache) > _MAX_CACHE_ENTRIES:
            # Evict the newest entries first, since frequent words tend to be cached early.
            cache.popitem()
        values = list(map(cache.get, self.distinct))
        cache_misses = [code for code, value in enumerate(values) if value is None]
        for code, value in zip(
            cache_misses,
            compute([self.distinct[code] for code in cache_misses]),
            strict=True,
        ):
            values[code] = value
            if len(self.distinct[code]) <= _MAX_CACHED_FRAGMENT_BYTES:
                cache[self.distinct[code]] = value
        return values

    def spell_out(
        self, token_ids_by_code: Sequence[bytes]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token IDs of all fragments in text order, along with each fragment's start offset."""
        _, byte_offsets, data = (
            pa.array(token_ids_by_code, pa.large_binary()).take(self.codes).buffers()
        )
        token_offsets = (
            np.frombuffer(byte_offsets, np.int64, len(self.codes) + 1)
            // TOKEN_ID_DTYPE.itemsize
        )
        return np.frombuffer(data, TOKEN_ID_DTYPE, token_offsets[-1]), token_offsets
