"""The lattice of all segmentations of a text under a SentencePiece model, with Viterbi and n-best search."""

import heapq
import math
from collections.abc import Iterator, Sequence
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from staypower.llm.fragments import TOKEN_ID_DTYPE

_SPACE_MARKER = "▁"
_PROBE_TEXT = "A  b\tﬁ Ａ "

# An incoming edge: the best score of a path ending with it, its start node, its token ids and its fragment index.
Edge = tuple[float, int, bytes, int]


class Vocabulary:
    """The vocabulary of a SentencePiece model with identity normalization and byte fallback.

    Such a model encodes any text losslessly. Piece scores come from the model: the log probability in a
    unigram model, and the negated rank in a BPE model.
    """

    def __init__(self, model: bytes) -> None:
        processor = SentencePieceProcessor(model_proto=model)
        self.prefix = (
            processor.normalize("a")
            .removesuffix("a")
            .replace(_SPACE_MARKER, " ")
            .encode()
        )
        self.byte_ids = np.array(
            [processor.piece_to_id(f"<0x{value:02X}>") for value in range(256)],
            TOKEN_ID_DTYPE,
        )
        preserves_text = (
            processor.normalize(_PROBE_TEXT).replace(_SPACE_MARKER, " ").encode()
            == self.prefix + _PROBE_TEXT.encode()
        )
        if not preserves_text or not all(
            map(processor.is_byte, self.byte_ids.tolist())
        ):
            raise ValueError(
                "Only a model with byte fallback and identity normalization can be decoded exactly"
            )

        surfaces = {
            piece_id: bytes([value])
            for value, piece_id in enumerate(self.byte_ids.tolist())
        }
        # A piece prefix that is not itself a piece maps to an empty tuple.
        self.pieces: dict[str, tuple] = {}
        # Safe split points: byte pairs that no piece spans. Multi-byte characters are never split.
        self.cuts = np.ones((256, 256), bool)
        self.cuts[:, 0x80:0xC0] = False
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        for piece_id in range(len(processor)):
            if not any(is_special(piece_id) for is_special in special_checks):
                text = processor.id_to_piece(piece_id).replace(_SPACE_MARKER, " ")
                surfaces[piece_id] = text.encode()
                self._add(piece_id, text, processor.get_score(piece_id))
        self._surfaces = pa.array(
            [surfaces.get(piece_id, b"") for piece_id in range(len(processor))]
        )

    def decode(self, ids: np.ndarray) -> bytes:
        """Decode token `ids` to bytes, skipping control and out-of-vocabulary ids."""
        pieces = self._surfaces.take(ids[(ids >= 0) & (ids < len(self._surfaces))])
        return (
            pieces.buffers()[2][: pieces.total_values_length]
            .to_pybytes()
            .removeprefix(self.prefix)
        )

    def viterbi(self, fragments: Sequence[bytes]) -> list[list[Edge]]:
        """Run the forward pass over consecutive fragments and return each node's incoming edges, best last."""
        lattice = [[(0.0, 0, b"", 0)]]
        lookup_piece = self.pieces.get
        for fragment_index, fragment in enumerate(fragments):
            text, offset = fragment.decode(errors="surrogateescape"), len(lattice) - 1
            lattice += [[] for _ in text]
            for start, char in enumerate(text):
                node = offset + start
                lattice[node].sort()
                forward_score = lattice[node][-1][0]
                if not lookup_piece(char):
                    fallback = self.byte_ids[
                        list(char.encode(errors="surrogateescape"))
                    ].tobytes()
                    lattice[node + 1].append(
                        (forward_score, node, fallback, fragment_index)
                    )
                for stop in range(start + 1, len(text) + 1):
                    if piece := lookup_piece(text[start:stop]):
                        lattice[offset + stop].append(
                            (forward_score + piece[0], node, piece[1], fragment_index)
                        )
                    elif piece is None:
                        break
        lattice[-1].sort()
        return lattice

    def _add(self, piece_id: int, text: str, score: float) -> None:
        for length in range(1, len(text)):
            self.pieces.setdefault(text[:length], ())
        self.pieces[text] = (
            score,
            piece_id.to_bytes(TOKEN_ID_DTYPE.itemsize, "little"),
        )
        for first, second in pairwise(text.encode()):
            self.cuts[first, second] = False


def best_path(lattice: list[list[Edge]]) -> tuple[bytes, float, float]:
    """Return the best path's token ids, score, and margin over the second best (the smallest score gap along it)."""
    ids, margin, node = [], math.inf, len(lattice) - 1
    while node:
        edges = lattice[node]
        best_score, node, piece, _ = edges[-1]
        ids.append(piece)
        if len(edges) > 1:
            margin = min(margin, best_score - edges[-2][0])
    return b"".join(reversed(ids)), lattice[-1][-1][0], margin


def best_paths(lattice: list[list[Edge]]) -> Iterator[tuple[float, list[Edge]]]:
    """Yield all paths, best first, each with its score loss relative to the best, using backward A* search.

    A node's forward score is an exact heuristic for the rest of the path. A partial path's priority
    therefore equals its final loss, and every expansion leads to the next result.
    """
    tiebreaker = count()
    heap = [(0.0, len(lattice) - 1, next(tiebreaker), None)]
    while heap:
        loss, node, _, tail = heapq.heappop(heap)
        if node:
            best_score = lattice[node][-1][0]
            for edge in lattice[node]:
                heapq.heappush(
                    heap,
                    (
                        loss + (best_score - edge[0]),
                        edge[1],
                        next(tiebreaker),
                        (edge, tail),
                    ),
                )
            continue
        path = []
        while tail:
            edge, tail = tail
            path.append(edge)
        yield loss, path
