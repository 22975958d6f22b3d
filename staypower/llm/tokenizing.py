"""Encode text as token ids using a `tokenizers` definition file."""

import string
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
from tokenizers import Tokenizer

from staypower.llm.fragments import TOKEN_ID_DTYPE, Fragments
from staypower.llm.tasks import split_by_size

_PROBE_TEXT = "It's a probe, of Words.  Two blanks;\ta tab!\nA line?\r\n\n3.5 cafés (x), e.g. end... "
_BYTES_PER_CALL = 1 << 14


class Encoder:
    """Tokenizer wrapper that caches token ids per word and does not add special tokens."""

    def __init__(self, definition: bytes) -> None:
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memory = {}
        self._cuts = _build_word_boundary_table()
        # Fall back to encoding whole texts if the token ids depend on neighbouring words.
        if (
            self.encode([_PROBE_TEXT.encode()])[0].tolist()
            != self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        ):
            self._cuts[:] = False

    def encode(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return the token ids for each text. Invalid UTF-8 is decoded as the replacement character."""
        fragments = Fragments.of(texts, self._cuts)
        token_ids, offsets = fragments.spell_out(
            fragments.look_up(self._memory, self._encode_fragments)
        )
        return [
            token_ids[start:stop] for start, stop in pairwise(offsets[fragments.bounds])
        ]

    def _encode_fragments(self, fragments: list[bytes]) -> Iterator[bytes]:
        for batch_start, batch_stop in split_by_size(
            np.array([len(fragment) for fragment in fragments], int), _BYTES_PER_CALL
        ):
            words = [
                fragment.decode(errors="replace")
                for fragment in fragments[batch_start:batch_stop]
            ]
            encoded = self._tokenizer.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
            id_bytes = np.array(encoded.ids, TOKEN_ID_DTYPE).tobytes()
            offsets = (
                np.searchsorted(encoded.word_ids, np.arange(len(words) + 1))
                * TOKEN_ID_DTYPE.itemsize
            )
            yield from (
                id_bytes[start:stop] for start, stop in pairwise(offsets.tolist())
            )


def _build_word_boundary_table() -> np.ndarray:
    """Build a lookup table of word boundaries: before a whitespace run, and between a letter and punctuation."""
    whitespace, letters, punctuation = (
        list(chars.encode())
        for chars in (string.whitespace, string.ascii_letters, ".,;:!?")
    )
    is_boundary = np.zeros((256, 256), bool)
    is_boundary[:, whitespace] = True
    is_boundary[np.ix_(whitespace, whitespace)] = False
    is_boundary[np.ix_(letters, punctuation)] = True
    return is_boundary
