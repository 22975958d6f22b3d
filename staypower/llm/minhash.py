"""MinHash signatures of word shingles, and Bayesian pruning of candidate pairs based on those signatures."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np

from staypower.llm.hashing import hash_windows, hash_words
from staypower.llm.tasks import mark_run_starts, concat_ranges, split_by_size

SIGNATURE_LENGTH = 200
SIGNATURE_DTYPE = np.dtype("<u2")
VALUES_PER_STEP = 25

_MULTIPLIERS = np.random.default_rng(0).integers(
    1 << 32, size=SIGNATURE_LENGTH, dtype=np.uint32
) | np.uint32(1)
_SHINGLE_BATCH_SIZE = 1024
_PAIR_BATCH_SIZE = 1 << 17


def hash_shingles(text: bytes, width: int) -> np.ndarray:
    """Return sorted, distinct 64-bit hashes of `width`-word shingles. A shorter text with any words is one shingle."""
    word_hashes = hash_words(text.split())
    shingles = np.sort(hash_windows(word_hashes, min(width, len(word_hashes))))
    return shingles[mark_run_starts(shingles)]


def compute_signature(shingles: np.ndarray) -> bytes:
    """Return the low 16 bits of the minimum shingle hash under each hash function."""
    min_hashes = np.full(SIGNATURE_LENGTH, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
        batch = shingles[start : start + _SHINGLE_BATCH_SIZE].astype(np.uint32)
        min_hashes = np.minimum(min_hashes, (_MULTIPLIERS[:, None] * batch).min(axis=1))
    return min_hashes.astype(SIGNATURE_DTYPE).tobytes()


def count_shared_shingles(
    shingle_sets: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the exact intersection size of each `left` shingle set with each `right` shingle set."""
    set_ids = np.repeat(
        np.arange(len(shingle_sets)), [len(shingles) for shingles in shingle_sets]
    )
    _, shingle_ids, frequencies = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    # A shingle unique to one set contributes to no pair, and one common to all sets contributes to every pair.
    is_informative = (frequencies > 1) & (frequencies < len(shingle_sets))
    shared_counts = np.full(
        (len(left), len(right)),
        np.count_nonzero(frequencies == len(shingle_sets)),
        np.int32,
    )
    set_ids = set_ids[is_informative[shingle_ids]]
    columns = (np.cumsum(is_informative) - 1)[shingle_ids[is_informative[shingle_ids]]]
    batch_ids, columns = np.divmod(columns, _SHINGLE_BATCH_SIZE)
    for batch_id in range(batch_ids.max(initial=-1) + 1):
        in_batch = batch_ids == batch_id
        incidence = np.zeros((len(shingle_sets), _SHINGLE_BATCH_SIZE), np.float32)
        incidence[set_ids[in_batch], columns[in_batch]] = 1
        shared_counts += (incidence[left] @ incidence[right].T).astype(np.int32)
    return shared_counts


@dataclass(frozen=True)
class SimilarityConfig:
    """The similarity threshold, shingle size and false-negative tolerance for linking documents.

    `tolerance` bounds both the probability that a pair at the threshold shares no band, and a pruned pair's
    posterior probability of reaching the threshold. Both kinds of miss fall off quickly above the threshold.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    tolerance: float = 2e-7

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or not self.band_values:
            raise ValueError(
                f"{SIGNATURE_LENGTH} MinHash values can't find a similarity of {self.threshold} reliably"
            )

    @cached_property
    def band_values(self) -> int:
        """The largest LSH band width whose false-negative rate at the threshold is within tolerance."""
        widths = range(1, SIGNATURE_LENGTH + 1)
        miss_rates = {
            width: (1 - self.threshold**width) ** (SIGNATURE_LENGTH // width)
            for width in widths
        }
        return max(
            (width for width in widths if miss_rates[width] <= self.tolerance),
            default=0,
        )

    @cached_property
    def matches_needed(self) -> dict[int, int]:
        """The minimum matches to keep a pair, keyed by number of values compared (Satuluri and Parthasarathy, 2012).

        With a uniform prior, m matches in n give a Beta(m + 1, n - m + 1) posterior. Its mass above the
        threshold t is the probability of at most m successes in n + 1 trials with success probability t.
        """
        min_matches, t = {}, self.threshold
        for n in range(VALUES_PER_STEP, SIGNATURE_LENGTH + 1, VALUES_PER_STEP):
            posteriors = accumulate(
                math.comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m) for m in range(n)
            )
            min_matches[n] = sum(posterior < self.tolerance for posterior in posteriors)
        return min_matches

    def promising_pairs(
        self,
        signatures: np.ndarray,
        bands: np.ndarray,
        candidate_starts: np.ndarray,
        candidate_counts: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Compare each row with its range of candidates in bounded batches, and yield the pairs that pass pruning.

        A pair is kept only for its first matching band, so at most one bucket emits it.
        """
        whole_bands = signatures[
            :, : SIGNATURE_LENGTH // self.band_values * self.band_values
        ]
        by_band = (
            np.ascontiguousarray(whole_bands)
            .view(f"V{self.band_values * SIGNATURE_DTYPE.itemsize}")
            .T
        )
        buckets = [
            np.unique(band, return_inverse=True)[1]
            for band in by_band[: bands.max(initial=0)]
        ]
        for start, stop in split_by_size(candidate_counts, _PAIR_BATCH_SIZE):
            a = np.repeat(np.arange(start, stop), candidate_counts[start:stop])
            b = concat_ranges(
                candidate_starts[start:stop], candidate_counts[start:stop]
            )
            for band_index, bucket in enumerate(buckets):
                is_new_pair = (bucket[a] != bucket[b]) | (bands[a] <= band_index)
                a, b = a[is_new_pair], b[is_new_pair]
            matches = np.zeros(len(a), np.int64)
            for n_compared, min_matches in self.matches_needed.items():
                values = signatures[:, n_compared - VALUES_PER_STEP : n_compared]
                matches += np.count_nonzero(values[a] == values[b], axis=1)
                is_candidate = matches >= min_matches
                a = a[is_candidate]
                b = b[is_candidate]
                matches = matches[is_candidate]
            yield a, b
