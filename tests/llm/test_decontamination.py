"""Test benchmark contamination detection against brute-force reference implementations."""

import random
import re
from os.path import commonprefix

import numpy as np
import pytest
from corpora import to_multiset, documents, make_edge_case_rows, generate_prose
from hypothesis import given
from hypothesis import strategies as st

from gaugecast.llm import decontamination
from gaugecast.llm.decontamination import (
    find_benchmark_overlaps,
    drop_contaminated,
    longest_matches,
)
from gaugecast.llm.suffix_array import SuffixArray
from gaugecast.session import create_small_dataframe

WORD_ID_LISTS = st.lists(st.integers(0, 2), max_size=30)


@given(st.lists(WORD_ID_LISTS, min_size=1, max_size=4), WORD_ID_LISTS)
def test_suffix_array_sorts_suffixes_and_finds_all_longest_matches(docs, item):
    words = [
        word for doc_index, doc in enumerate(docs) for word in (*doc, 3 + doc_index)
    ]
    suffix_array = SuffixArray(np.int32(words))
    query = np.int32([*item, -1])
    starts = np.arange(len(item))
    assert suffix_array.order.tolist() == sorted(
        range(len(words)), key=lambda position: words[position:]
    )
    match_lengths = suffix_array.longest_matches(query, starts, len(item) - starts)
    for start, length, low, high in zip(
        starts, match_lengths, *suffix_array.occurrences(query, starts, match_lengths)
    ):
        prefix_lengths = [
            len(commonprefix([item[start:], words[position:]]))
            for position in range(len(words))
        ]
        assert length == max(prefix_lengths)
        assert sorted(suffix_array.order[low:high]) == [
            position
            for position, prefix_length in enumerate(prefix_lengths)
            if prefix_length == length
        ]


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_overlaps(rows, items, window):
    item_ids_by_ngram = {}
    for item_id, words in (
        (item_id, split_words(text)) for item_id, text in items if split_words(text)
    ):
        for start in range(max(len(words) - window, 0) + 1):
            item_ids_by_ngram.setdefault(
                tuple(words[start : start + window]), set()
            ).add(item_id)
    for doc_id, text in {(doc_id, text or "") for doc_id, text in rows}:
        words, hit_positions, item_ids = split_words(text), set(), set()
        for width in {len(ngram) for ngram in item_ids_by_ngram}:
            for start in range(len(words) - width + 1):
                if matched_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + width])
                ):
                    hit_positions.update(range(start, start + width))
                    item_ids |= matched_ids
        spans = zip(
            sorted(k for k in hit_positions if k - 1 not in hit_positions),
            sorted(k + 1 for k in hit_positions if k + 1 not in hit_positions),
        )
        yield doc_id, len(words), tuple(spans), tuple(sorted(item_ids - {None})), len(
            hit_positions
        )


def overlaps_to_multiset(overlaps_df):
    rows = overlaps_df.collect()
    return to_multiset(
        (
            row.doc_id,
            row.n_words,
            tuple(map(tuple, row.spans)),
            tuple(row.item_ids),
            row.n_hit,
        )
        for row in rows
    )


def benchmark(spark, items, id_type="long"):
    return create_small_dataframe(
        spark, items, f"item_id {id_type}, text string"
    ).selectExpr("*", "1 AS size", "2 AS doc_id")


PASSAGES = [generate_prose(100 + index, 30) for index in range(4)]
BENCHMARK_ITEMS = [
    *enumerate(PASSAGES),
    (10, f"{PASSAGES[0]} and more"),
    (3, PASSAGES[3]),
    (3, "a second text of item 3"),
    (4, "Émile İSTANBUL"),
    (5, "go go go go go go go go go go go"),
    (None, "tail, SPACE"),
    (6, None),
    (7, "?!"),
]
CORPUS_ROWS = make_edge_case_rows(
    [
        f"{generate_prose(1, 40)} {PASSAGES[0].upper()} {generate_prose(2, 9)} {PASSAGES[1]} {PASSAGES[2]}",
        "_".join(PASSAGES[3].split()[5:15]),
        "A second text: of item 3." * 3,
        " ".join(PASSAGES[1].split()[:9]),
        " ".join(PASSAGES[1].split()[9:18]),
        " ".join(PASSAGES[2].split()[-9:]),
        "go " * 500,
        "émile İstanbul",
    ]
)


@pytest.mark.parametrize(
    ("shard_bytes", "part_bytes", "window"),
    [(2**20, 2**20, 10), (300, 400, 10), (300, 2**20, 2)],
)
def test_overlaps_match_reference_regardless_of_sharding(
    spark, monkeypatch, shard_bytes, part_bytes, window
):
    monkeypatch.setattr(decontamination, "SHARD_BYTES", shard_bytes)
    overlaps_df = find_benchmark_overlaps(
        documents(spark, CORPUS_ROWS),
        benchmark(spark, BENCHMARK_ITEMS),
        window,
        part_bytes,
    )
    assert overlaps_to_multiset(overlaps_df) == to_multiset(
        reference_overlaps(CORPUS_ROWS, BENCHMARK_ITEMS, window)
    )


def test_drops_only_contaminated_rows_and_preserves_columns(spark):
    docs_df = documents(spark, CORPUS_ROWS)
    overlaps_df = find_benchmark_overlaps(docs_df, benchmark(spark, BENCHMARK_ITEMS))
    for max_overlap_ratio in (0.0, 0.9):
        overlap_by_row = {
            row: next(reference_overlaps([row], BENCHMARK_ITEMS, 10))
            for row in CORPUS_ROWS
        }
        expected = [
            row
            for row in CORPUS_ROWS
            if overlap_by_row[row][-1] <= max_overlap_ratio * overlap_by_row[row][1]
        ]
        clean_df = drop_contaminated(docs_df, overlaps_df, max_overlap_ratio)
        assert clean_df.columns == docs_df.columns and to_multiset(
            clean_df.select("doc_id", "text")
        ) == to_multiset(expected)
        assert 0 < len(expected) < len(CORPUS_ROWS)


@pytest.mark.parametrize("part_bytes", [2**20, 120])
def test_finds_first_occurrence_of_longest_match_for_each_suffix(
    spark, monkeypatch, part_bytes
):
    monkeypatch.setattr(decontamination, "SHARD_BYTES", 200)
    rng = random.Random(3)
    rows = [
        (50 - index, " ".join(rng.choices("abc", k=rng.randrange(40))))
        for index in range(30)
    ]
    items = [
        (f"q{index}", " ".join(rng.choices("abcd", [9, 9, 9, 1], k=25)))
        for index in range(4)
    ]
    expected = []
    for item_id, item_words in (
        (item_id, split_words(text)) for item_id, text in items
    ):
        for start in range(len(item_words)):
            doc_suffixes = (
                (doc_id, k, split_words(text)[k:])
                for doc_id, text in rows
                for k in range(len(split_words(text)))
            )
            neg_length, *location = min(
                (-len(commonprefix([item_words[start:], suffix])), doc_id, k)
                for doc_id, k, suffix in doc_suffixes
            )
            expected += [(item_id, start, -neg_length, *location)] * (neg_length < 0)
    docs_df = documents(spark, [*rows, (None, rows[0][1]), (1, None)])
    assert to_multiset(
        longest_matches(docs_df, benchmark(spark, items, "string"), part_bytes)
    ) == to_multiset(expected)


def test_finds_passage_at_end_of_text_larger_than_a_shard(spark):
    text = f"{generate_prose(7, 5000)} " * 400 + PASSAGES[1]
    assert len(text) > decontamination.SHARD_BYTES
    overlaps_df = find_benchmark_overlaps(
        documents(spark, [(1, text)]), benchmark(spark, BENCHMARK_ITEMS)
    )
    assert overlaps_to_multiset(overlaps_df) == to_multiset(
        [(1, 2_000_030, ((2_000_000, 2_000_030),), (1,), 30)]
    )


def test_empty_tables(spark):
    assert (
        find_benchmark_overlaps(
            documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)
        ).count()
        == 0
    )
    assert overlaps_to_multiset(
        find_benchmark_overlaps(documents(spark, CORPUS_ROWS), benchmark(spark, []))
    ) == to_multiset(reference_overlaps(CORPUS_ROWS, [], 10))
    assert (
        longest_matches(documents(spark, CORPUS_ROWS), benchmark(spark, [])).count()
        == 0
    )
