"""Test best-fit packing against a list-based reference, and the round trip between documents and chunks."""

import random
from collections import Counter

import numpy as np
import pytest
from corpora import (
    to_multiset,
    documents,
    reference_token_ids,
    make_edge_case_rows,
    generate_prose,
    tokenizer_path,
)

from gaugecast.llm.packing import OpenBins, assemble_sequences, pack_documents


@pytest.mark.parametrize("max_open", [1, 3, 50])
def test_places_items_in_best_fit_bin_and_evicts_fullest_bin(max_open):
    rng, bins, free_spaces, used_by_bin = (
        random.Random(max_open),
        OpenBins(40, max_open),
        [],
        Counter(),
    )
    for length in rng.choices(range(1, 41), k=2000):
        best_fit_space = min(
            (space for space in free_spaces if space >= length), default=40
        )
        bin_id, offset = bins.place(length)
        assert offset == 40 - best_fit_space == used_by_bin[bin_id]
        used_by_bin[bin_id] += length
        if best_fit_space < 40:
            free_spaces.remove(best_fit_space)
        if best_fit_space > length:
            free_spaces = sorted(free_spaces)[len(free_spaces) == max_open :] + [
                best_fit_space - length
            ]
        assert bins.n_open == len(free_spaces) <= max_open


@pytest.mark.parametrize(
    "stream_bytes", [1, 2**40], ids=["packed in place", "gathered"]
)
def test_chunks_preserve_all_tokens_and_pack_densely(spark, monkeypatch, stream_bytes):
    monkeypatch.setattr("gaugecast.llm.packing.MIN_STREAM_BYTES", stream_bytes)
    capacity, rng = 64, random.Random(0)
    boundary_texts = [" a" * n for n in (capacity - 1, capacity, 2 * capacity - 1)]
    rows = make_edge_case_rows(
        [
            *(generate_prose(seed, rng.randint(1, 30)) for seed in range(400)),
            generate_prose(0, 20_000),
            *boundary_texts,
        ]
    )
    packed_df = pack_documents(
        documents(spark, rows), tokenizer_path(), end_id=0, capacity=capacity
    )
    chunks = packed_df.collect()

    expected = []
    for doc_id, text in rows:
        token_ids = np.array(reference_token_ids(text) + [0], "<u4")
        boundaries = [
            0,
            *range((len(token_ids) - 1) % capacity + 1, len(token_ids) + 1, capacity),
        ]
        expected += [
            (doc_id, n, start, end - start, token_ids[start:end].tobytes())
            for n, (start, end) in enumerate(zip(boundaries, boundaries[1:]))
        ]
    assert to_multiset(chunk[:5] for chunk in chunks) == to_multiset(expected)

    sequences = {}
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert 4 * chunk.offset == len(sequences.setdefault(chunk.sequence_id, b""))
        sequences[chunk.sequence_id] += chunk.token_ids
    assert max(map(len, sequences.values())) == 4 * capacity
    short_chunks = [chunk for chunk in chunks if chunk.length < capacity]
    assert (
        len({chunk.sequence_id for chunk in short_chunks})
        <= 1.05 * sum(chunk.length for chunk in short_chunks) / capacity
    )
    assert {
        row.sequence_id: row.token_ids
        for row in assemble_sequences(packed_df).collect()
    } == sequences


def test_sequence_ids_are_unique_across_streams(spark, monkeypatch):
    monkeypatch.setattr("gaugecast.llm.packing.MIN_STREAM_BYTES", 1)
    chunks = pack_documents(
        documents(spark, [(n, "word") for n in range(30)]), tokenizer_path(), 0
    ).collect()
    assert len({chunk.sequence_id for chunk in chunks}) == 3
    assert len({(chunk.sequence_id, chunk.offset) for chunk in chunks}) == 30


def test_small_corpus_uses_all_cores_and_packs_independently_of_partitioning(
    spark, capsys
):
    docs_df = documents(spark, [(n, generate_prose(n, 1 + n % 40)) for n in range(200)])
    packed_df, coalesced_packed_df = (
        pack_documents(df, tokenizer_path(), 0, 64)
        for df in (docs_df, docs_df.coalesce(1))
    )
    packed_df.explain()
    assert (
        f"RoundRobinPartitioning({spark.sparkContext.defaultParallelism})"
        in capsys.readouterr().out
    )
    assert packed_df.collect() == coalesced_packed_df.collect()


def test_empty_input_produces_no_sequences(spark):
    assert (
        assemble_sequences(
            pack_documents(documents(spark, []), tokenizer_path(), 0)
        ).collect()
        == []
    )
