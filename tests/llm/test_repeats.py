"""Tests for substring deduplication and Burrows-Wheeler transform (BWT) merging against brute-force references."""

import hashlib
import os
import re
from collections import Counter
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from staypower.llm import queries
from staypower.llm.bwt import merge, transform
from staypower.llm.repeats import remove_repeats, strip_repeats
from tests.llm.corpus import sort_rows, create_documents_df, make_edge_case_rows, prose
from tests.support import read_pandas

SHARDS = st.lists(
    st.lists(st.sampled_from(b"\x00a\xff"), max_size=40).map(bytes),
    min_size=1,
    max_size=4,
)


def brute_force_repeated_spans(rows, window):
    """Yield the expected (doc_id, n_bytes, spans, kept) per document by counting every sliding window of bytes."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        hash(text[start : start + window])
        for _, text in texts
        for start in range(len(text) - window + 1)
    )
    for doc_id, text in texts:
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if counts[hash(text[start : start + window])] > 1:
                duplicate_mask[start : start + window] = b"x" * window
        deduplicated = bytes(
            byte
            for byte, is_duplicate in zip(text, duplicate_mask, strict=True)
            if not is_duplicate
        )
        yield doc_id, len(text), [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ], deduplicated


def assert_matches_brute_force(spark, rows, window, **options):
    result_rows = remove_repeats(
        create_documents_df(spark, rows), window, **options
    ).collect()
    actual = (
        (*row[:2], list(map(tuple, row.spans)), bytes(row.kept)) for row in result_rows
    )
    assert sort_rows(actual) == sort_rows(brute_force_repeated_spans(rows, window))


@settings(deadline=None, database=None)
@given(SHARDS, st.integers(1, 30))
def test_bwt_merge_sorts_rotations_and_bounds_common_prefix_lengths(shards, depth):
    bwts = [transform(shard) for shard in shards]
    for shard, bwt in zip(shards, bwts, strict=True):
        assert list(bwt.positions) == sorted(
            range(len(shard) + 1), key=lambda start: shard[start:]
        )

    suffixes = (
        (shard, start) for shard in shards for start in transform(shard).positions
    )
    rotations = [
        ([*shard, -1] * (depth + 1))[start : start + depth] for shard, start in suffixes
    ]
    merged = merge([bwt.symbols for bwt in bwts], depth)
    assert list(merged.interleave) == sorted(
        range(len(rotations)), key=rotations.__getitem__
    )
    for i in range(1, len(rotations)):
        exact_lcp = len(
            os.path.commonprefix(
                [rotations[row] for row in merged.interleave[i - 1 : i + 1]]
            )
        )
        assert exact_lcp // 2 <= merged.common[i] <= exact_lcp and (
            merged.common[i] == depth
        ) == (exact_lcp == depth)


def test_handles_edge_case_rows_and_repeats_at_window_size(spark):
    exact = prose(1)[:200]
    short = prose(2)[:199]
    split = prose(3)[:300]
    texts = [
        f"<{exact}>",
        f"({exact})",
        f"<{short}>",
        f"({short})",
        split,
        split[:150],
        split[150:],
    ]
    texts += ["a" * 200, "b" * 201, "xyz" * 30_000, f"{prose(4)} {prose(5)} {prose(4)}"]
    texts.append(prose(-5, 40_000)[65_400:65_900])
    assert_matches_brute_force(
        spark, make_edge_case_rows() + list(enumerate(texts, 100)), 200
    )


@pytest.mark.usefixtures("as_if_large")
def test_splits_oversized_anchor_buckets_without_missing_repeats(spark):
    rng, passage = Random(0), prose(1, 8)
    noise = ["".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(400)]
    assert_matches_brute_force(
        spark,
        [(n, noise[n] + passage * (n % 3 == 0) + noise[-n]) for n in range(300)],
        24,
        bucket_bytes=400,
    )


def test_strip_repeats_preserves_schema_and_utf8_boundaries(spark):
    docs_df = create_documents_df(
        spark,
        [
            (1, f"one é{prose(1)}é end"),
            (2, f"two ǩ{prose(1)}è fin"),
            (3, None),
            (4, "clean"),
        ],
    )
    stripped_df = strip_repeats(docs_df)
    assert stripped_df.dtypes == docs_df.dtypes
    assert sort_rows(row[:3] for row in stripped_df.collect()) == sort_rows(
        [
            (1, "one  end", "extra"),
            (2, "two  fin", "extra"),
            (3, None, "extra"),
            (4, "clean", "extra"),
        ]
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(create_documents_df(spark, [])).collect() == []


def test_repeated_substrings_query_matches_brute_force(spark, small_dir):
    rows = read_pandas(small_dir, "documents")[["doc_id", "text"]].itertuples(
        index=False
    )
    expected = (
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in brute_force_repeated_spans(rows, 200)
    )
    assert sort_rows(
        queries.repeated_substrings(spark, small_dir).collect()
    ) == sort_rows(expected)
