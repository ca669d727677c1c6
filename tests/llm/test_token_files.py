"""Test that token files round-trip every token id through both bulk reads and point lookups."""

import uuid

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

from gaugecast.llm.addressable_codes import DacReader, encode
from gaugecast.llm.token_files import read_token_files, lookup_tokens, write_token_files
from gaugecast.session import create_small_dataframe


@pytest.mark.parametrize("size", [0, 1, 511, 512, 513, 5000])
def test_dac_round_trips_and_random_access_reads_few_bytes(size):
    rng = np.random.default_rng(size)
    values = (rng.integers(0, 2**32, size) >> rng.integers(0, 33, size)).astype(
        np.uint32
    )
    encoded, read_sizes = encode(values), []
    reader = DacReader(
        lambda offset, n_bytes: read_sizes.append(n_bytes)
        or encoded[offset : offset + n_bytes]
    )
    assert np.array_equal(reader.decode(), values)
    for index, value in enumerate(values):
        read_sizes.clear()
        assert reader[index] == value and sum(read_sizes) <= (
            69 if value < 256 else 5 * 69
        )
    with pytest.raises(IndexError):
        reader[size]


def test_small_values_encode_compactly():
    assert len(encode(np.arange(80_000) % 256)) < 80_000 * 1.15


@pytest.fixture(params=["local", "viewfs"])
def store_root(request, spark, tmp_path) -> str:
    """The test's temporary directory, as a local path or as a ViewFS mount that only Spark can resolve."""
    if request.param == "local":
        return str(tmp_path)
    mount_table = f"lake{uuid.uuid4().hex}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./corpus", tmp_path.as_uri()
    )
    return f"viewfs://{mount_table}/corpus"


def test_token_files_store_corpus_in_doc_id_order(
    spark, tmp_path, store_root, many_ranges, monkeypatch
):
    monkeypatch.setattr("gaugecast.llm.token_files.PAGE_TOKENS", 5000)
    rows = make_edge_case_rows(
        [*(generate_prose(seed, 40) for seed in range(60)), generate_prose(0, 30_000)]
    )
    local_dir = tmp_path / "token files é"
    path = f"{store_root}/token files é"
    write_token_files(documents(spark, rows), path, tokenizer_path(), end_id=2)
    # Simulate a partial file left behind by an executor lost mid-write.
    (local_dir / "tokens-00000000-999999.dac").write_bytes(b"DAC1 broken off")

    corpus_tokens, expected = [], []
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is None, row[0], (row[1] or "").encode())
    ):
        token_ids = reference_token_ids(text) + [2]
        expected.append(
            (
                doc_id,
                len(corpus_tokens),
                len(token_ids),
                np.array(token_ids, "<u4").tobytes(),
            )
        )
        corpus_tokens += token_ids
    assert (
        len(
            list(
                local_dir.glob(
                    "contents/*.parquet" if path.startswith("viewfs") else "*.dac"
                )
            )
        )
        > 3
    )
    assert to_multiset(read_token_files(spark, path)) == to_multiset(expected)

    valid_positions = {*range(0, len(corpus_tokens), 97), len(corpus_tokens) - 1}
    positions_df = create_small_dataframe(
        spark,
        [(n,) for n in [*valid_positions, 0, -1, len(corpus_tokens), None]],
        "position long",
    )
    assert to_multiset(lookup_tokens(positions_df, path)) == to_multiset(
        (n, corpus_tokens[n]) for n in valid_positions
    )


def test_empty_input_writes_empty_store_that_cannot_be_overwritten(spark, store_root):
    path = f"{store_root}/tokens"
    write_token_files(documents(spark, []), path, tokenizer_path(), end_id=2)
    assert read_token_files(spark, path).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(
            documents(spark, [(1, "a")]), path, tokenizer_path(), end_id=2
        )
