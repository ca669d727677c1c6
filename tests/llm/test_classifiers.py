"""Test the quality and toxicity classifiers on held-out texts, and their components against reference implementations."""

import random
import re
from collections import Counter
from dataclasses import astuple
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from corpora import to_multiset, documents, make_edge_case_rows, generate_prose
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugecast.llm.learning import Calibration, Sample, sample_labelled_texts
from gaugecast.llm.quality import fit_quality, train_quality
from gaugecast.llm.spelling import plain_form, extract_windows, extract_words
from gaugecast.llm.string_kernel import NystroemMap, SubsequenceKernel
from gaugecast.llm.toxicity import (
    KERNEL,
    SUSPECT_MARGIN,
    TrainingBudget,
    fit_svm,
    fit_toxicity,
    train_toxicity,
)
from gaugecast.session import create_small_dataframe

# Synthetic test data, like the texts these words are embedded in.
INSULTS = ["numbskull", "dimwit", "blockhead", "scoundrel"]


def make_toxic_text(seed, insult):
    return f"{generate_prose(seed, 6)} {insult} {generate_prose(seed + 1, 6)}"


def make_corrupted_text(seed):
    """Generate deliberately corrupted synthetic prose."""
    words = generate_prose(seed, 80).split()
    variants = (
        " | ".join(words),
        "!! ".join(words).upper(),
        "### ".join(words),
        " ".join(sorted(words[:4] * 20)),
    )
    return variants[seed % 4]


def make_sample(positives, negatives):
    return Sample(
        pa.array([text.encode() for text in positives + negatives]),
        np.arange(len(positives + negatives)) < len(positives),
    )


def scores(model, texts):
    return model.scorer()(pa.array(texts, pa.string())).to_numpy()


@pytest.fixture(scope="module")
def toxicity():
    toxic_texts = [make_toxic_text(seed, INSULTS[seed % 4]) for seed in range(60)] + [
        generate_prose(500, 12)
    ]
    return train_toxicity(
        make_sample(
            toxic_texts, [generate_prose(seed, 13) for seed in range(100, 300)]
        ),
        TrainingBudget(n_landmarks=64),
    )


@pytest.fixture(scope="module")
def quality():
    return train_quality(
        make_sample(
            [generate_prose(seed, 100) for seed in range(100, 200)],
            [make_corrupted_text(seed) for seed in range(60)],
        )
    )


def to_utf16_array(words):
    return pa.array([word.encode("utf-16-le") for word in words], pa.binary())


@pytest.mark.parametrize(
    "kernel", [KERNEL, SubsequenceKernel((2, 3), 0.5), SubsequenceKernel((3, 5), 0.0)]
)
def test_kernel_counts_shared_subsequences_with_gaps_of_any_size(kernel):
    def build_feature_vector(word):
        padded = f" {word} ".ljust(min(kernel.lengths))
        weights = Counter()
        for indices in (
            indices
            for length in kernel.lengths
            for indices in combinations(range(len(padded)), length)
        ):
            weights["".join(padded[index] for index in indices)] += kernel.decay ** (
                np.ptp(indices) + 1 - len(indices)
            )
        return Counter(
            {
                key: weight / np.linalg.norm(list(weights.values()))
                for key, weight in weights.items()
            }
        )

    words = ["dimwit", "dimxwit", "dixyzmwit", "banana", "bananana", "a", "été"]
    vectors = [build_feature_vector(word) for word in words]
    expected = np.array(
        [
            [sum(a[key] * weight for key, weight in b.items()) for b in vectors[:4]]
            for a in vectors
        ]
    )
    feature_map = NystroemMap(kernel, to_utf16_array(words[:4]))
    np.testing.assert_allclose(
        feature_map.similarities(to_utf16_array(words)), expected, atol=1e-6
    )
    embeddings = feature_map.embed(to_utf16_array(words))
    coefficients = np.arange(4.0) - 2
    np.testing.assert_allclose(embeddings @ embeddings[:4].T, expected, atol=1e-5)
    for floor in (-np.inf, -0.1, 0.3):
        dot_products = kernel.dot(
            to_utf16_array(words), feature_map.fold(coefficients), floor
        )
        np.testing.assert_allclose(
            dot_products, np.maximum(embeddings @ coefficients, floor), atol=1e-5
        )


def test_svm_matches_gradient_descent_on_squared_hinge_loss():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(200, 5)).astype(np.float32)
    sample_weights = rng.uniform(0.5, 2, 200)
    labels = np.sign(features[:, 0] - features[:, 1] + 0.5 + rng.normal(0, 0.5, 200))
    design_matrix = np.column_stack([features, np.ones(200)])
    penalty = np.array([1] * 5 + [1e-3])
    weights = np.zeros(6)
    for _ in range(3000):
        slacks = np.maximum(1 - labels * (design_matrix @ weights), 0)
        weights += (
            design_matrix.T @ (sample_weights * labels * slacks) - penalty * weights
        ) / 400
    coefficients, bias = fit_svm(features, labels, sample_weights)
    np.testing.assert_allclose([*coefficients, bias], weights, atol=0.01)


def reference_words(text):
    """Return the alphanumeric runs, followed by each group of adjacent runs joined into one word.

    Adjacent runs are grouped if no whitespace separates them or both are single characters.
    """
    runs = list(re.finditer(r"[^\W_]+", text))
    groups = []
    for previous, run in pairwise([None, *runs]):
        if not previous or (
            re.search(r"\s", text[previous.end() : run.start()])
            and len(previous[0] + run[0]) > 2
        ):
            groups.append([])
        groups[-1].append(run[0])
    return [run[0] for run in runs] + [
        "".join(group) for group in groups if len(group) > 1
    ]


def reference_windows(word):
    filler_indices = {
        match.start() + offset
        for match in re.finditer(r"(?=(.).\1(?!\1).\1)", word)
        for offset in (0, 2, 4)
    }
    word = re.sub(
        r"(.)\1+",
        r"\1",
        "".join(
            letter for index, letter in enumerate(word) if index not in filler_indices
        ),
    )
    return [word[start : start + 24] for start in range(0, len(word) - 24, 8)] + [
        word[-24:]
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.text("abx1é  .\n_·\u200b\u3000", max_size=30)
        | st.text("abcdx", min_size=40),
        max_size=4,
    )
)
def test_word_and_window_extraction_matches_reference(texts):
    words, text_indices = extract_words(texts)
    expected = [
        (index, word)
        for index, text in enumerate(texts)
        for word in reference_words(text)
    ]
    decoded_words = [word.decode("utf-16-le") for word in words.to_pylist()]
    assert Counter(zip(text_indices, decoded_words)) == Counter(expected)
    windows, offsets = extract_windows(words)
    for word, (start, end) in zip(decoded_words, pairwise(offsets)):
        assert windows[start:end].equals(to_utf16_array(reference_windows(word)))


def test_toxicity_score_matches_reference_regardless_of_chunk_length(
    toxicity, monkeypatch
):
    weights = np.bincount(toxicity.slots, toxicity.weights, 2**20)

    def reference_score(text):
        word_counts = Counter(
            tuple(reference_windows(word))
            for word in reference_words(plain_form(text.encode()))
        )
        excess_margins = {
            windows: KERNEL.dot(to_utf16_array(windows), weights).max()
            + toxicity.bias
            - SUSPECT_MARGIN
            for windows in word_counts
        }
        max_excess = max(0, *excess_margins.values())
        n_toxic = sum(
            (1 + np.log(word_counts[windows]))
            * np.clip(excess_margins[windows], 0, 1) ** 2
            for windows in word_counts
        )
        document_score = toxicity.calibration(
            np.array(
                [
                    [
                        min(max_excess, 1),
                        np.log1p(n_toxic),
                        np.log1p(word_counts.total() / 500),
                    ]
                ]
            )
        )
        return max(
            document_score[0], toxicity.of_worst_word(np.array([[max_excess]]))[0]
        )

    texts = [
        generate_prose(1, 300),
        make_toxic_text(2, "dimw"),
        make_toxic_text(3, "d i m x w i t") * 3,
        make_toxic_text(4, "scoun-drel Dimwitt"),
    ]
    for chunk_length in (10, 2**22):
        monkeypatch.setattr("gaugecast.llm.spelling.STRETCH_LENGTH", chunk_length)
        monkeypatch.setattr("gaugecast.llm.toxicity.STRETCH_LENGTH", chunk_length)
        assert scores(toxicity, texts) == pytest.approx(
            [reference_score(text) for text in texts], rel=1e-4
        )


@pytest.mark.parametrize(
    "insult",
    [
        *(
            "dimwit",
            "BLOCKHEAD!!",
            "d.i.m.w.i.t",
            "d i m w i t",
            "block-head",
            "numbsxkull",
            "scounndrel",
            "bl0ckhead",
        ),
        *(
            "diqmwzit",
            "sc7ouxndrqel",
            "nxuxmxbxsxkxuxlxl",
            "ddiimmwwiitt",
            "·".join("dimwit"),
            "\u200b".join("dimwit"),
        ),
        *("ｄｉｍｗｉｔ", " ".join("blockhead" * 9)),
    ],
)
def test_detects_obfuscated_insults(toxicity, insult):
    assert (
        scores(
            toxicity, [make_toxic_text(seed, insult) for seed in range(1000, 1010)]
        ).min()
        >= 0.3
    )


def test_passes_clean_text_and_detects_insults_at_end_of_long_text(toxicity):
    assert (
        scores(toxicity, [generate_prose(seed, 13) for seed in range(1000, 1200)]).max()
        < 0.3
    )
    long_text = generate_prose(0, 100_000)
    clean_score, toxic_score = scores(
        toxicity, [long_text, f"{long_text} {' '.join(INSULTS)}"]
    )
    assert clean_score < 0.3 <= toxic_score
    assert (
        scores(toxicity, [f"{long_text} {insult}" for insult in INSULTS]).min() >= 0.3
    )


def test_topic_bias_and_near_duplicates_do_not_cause_false_positives():
    def add_topic_word(seed, text):
        return f"{text} football{'abcdefghij'[seed % 10]}{seed % 7}"

    toxic_texts = [
        add_topic_word(seed, make_toxic_text(2 * seed, INSULTS[seed % 4]))
        for seed in range(200)
    ]
    toxic_texts += [
        f"{generate_prose(7, 60)} zucchini dimwit {generate_prose(8, 60)} {index}"
        for index in range(40)
    ]
    clean_texts = [
        (
            add_topic_word(seed, generate_prose(seed, 13))
            if seed % 3 == 0
            else generate_prose(seed, 14)
        )
        for seed in range(500, 800)
    ]
    model = train_toxicity(
        make_sample(toxic_texts, clean_texts), TrainingBudget(n_landmarks=64)
    )
    benign_texts = [
        add_topic_word(seed, make_toxic_text(seed, "zucchini"))
        for seed in range(1000, 1070)
    ]
    assert (
        scores(model, benign_texts).max()
        < 0.3
        <= scores(model, [make_toxic_text(1000, "dimwit")])[0]
    )


def test_quality_features_match_per_window_compression(quality):
    def compressed_size(window, dictionary):
        compressor = zstandard.ZstdCompressor(
            level=5, dict_data=zstandard.ZstdCompressionDict(dictionary)
        )
        frame = compressor.compress(window)
        return len(frame) - zstandard.frame_header_size(frame) - 3

    texts = [
        generate_prose(1000, 600).encode()[:2048],
        *(make_corrupted_text(seed).encode()[:256] * 4 for seed in range(1000, 1004)),
    ]
    for text, (ratio_diff, _, compression_ratio) in zip(
        texts, quality.dictionaries.measure(pa.array(texts))
    ):
        windows = [text[start : start + 256] for start in range(0, len(text), 256)]
        good_ratio, bad_ratio = (
            sum(compressed_size(window, dictionary) for window in windows) / len(text)
            for dictionary in astuple(quality.dictionaries)
        )
        assert (ratio_diff, compression_ratio) == pytest.approx(
            (bad_ratio - good_ratio, good_ratio), abs=0.02
        )


def test_quality_separates_unseen_texts(quality):
    assert (
        scores(
            quality,
            [generate_prose(seed, 150) for seed in range(1000, 1100)]
            + [generate_prose(0, 100_000)],
        ).min()
        >= 0.5
    )
    assert (
        scores(
            quality,
            [make_corrupted_text(seed) for seed in range(1000, 1100)]
            + [generate_prose(0, 300) + make_corrupted_text(1) * 500],
        ).max()
        < 0.5
    )


@pytest.mark.parametrize("name", ["toxicity", "quality"])
def test_transform_scores_edge_case_rows_independently(spark, request, name):
    model = request.getfixturevalue(name)
    rows = make_edge_case_rows(
        [
            generate_prose(1, 50),
            make_corrupted_text(2),
            make_toxic_text(3, "dimwit"),
            "x" * 10**5,
        ]
    )
    docs_df = documents(spark, rows)
    scored_df = model.transform(docs_df)
    assert scored_df.columns == docs_df.columns
    expected = [(doc_id, text, scores(model, [text])[0]) for doc_id, text in rows]
    assert to_multiset(scored_df.select("doc_id", "text", "score")) == to_multiset(
        expected
    )
    assert all(0 <= score <= 1 if text else score == 0 for _, text, score in expected)
    assert model.transform(documents(spark, [])).collect() == []


@pytest.mark.parametrize("labels", [[], [(1, 1)]])
def test_models_are_constant_when_a_class_is_missing(spark, labels):
    docs_df = documents(spark, [(1, "some text")])
    labels_df = create_small_dataframe(spark, labels, "doc_id long, label int")
    assert scores(
        fit_toxicity(docs_df, labels_df), ["some text", "other"]
    ).tolist() == [0, 0]
    assert scores(
        fit_quality(docs_df, labels_df), ["some text", "other"]
    ) == pytest.approx(2 / 3 if labels else 0.5)


@pytest.mark.parametrize("train", [train_quality, train_toxicity])
@pytest.mark.parametrize(
    "texts",
    [(["a"], ["b"]), (["!"], ["?"]), (["x" * 9000, "x y"], ["y " * 9000, "y x"])],
)
def test_degenerate_samples_produce_valid_probabilities(train, texts):
    probabilities = scores(train(make_sample(*texts)), ["a", "b", "x y z"])
    assert ((probabilities >= 0) & (probabilities <= 1)).all()


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    rows = [(n, f"text {n:05}") for n in range(300)]
    labels_df = create_small_dataframe(
        spark, [(n, int(n < 4)) for n in range(400)], "doc_id long, label int"
    )
    row_limited = sample_labelled_texts(
        documents(spark, rows, 2), labels_df, max_rows=20, max_bytes=10**6
    )
    byte_limited = sample_labelled_texts(
        documents(spark, rows, 5), labels_df, max_rows=100, max_bytes=205
    )
    assert (
        Counter(row_limited.labels) == {False: 20, True: 4}
        and row_limited.base_rate == 0.01
    )
    assert row_limited.texts.equals(byte_limited.texts)


def test_sample_handles_conflicting_labels_nulls_and_duplicates(spark):
    rows = [
        (1, "both"),
        (2, "null"),
        (3, None),
        (4, "copy"),
        (4, "copy"),
        (5, "copy"),
        (None, "no id"),
    ]
    labels = [(1, 0), (1, 1), (2, None), (3, 1), (4, 0), (5, 0), (None, 1), (9, 1)]
    sample = sample_labelled_texts(
        documents(spark, rows),
        create_small_dataframe(spark, labels, "doc_id long, label int"),
        10,
        1000,
    )
    assert list(zip(sample.texts.to_pylist(), sample.labels)) == [
        (b"copy", False),
        (b"both", True),
    ]


def test_calibration_recovers_probabilities_from_a_balanced_sample():
    rng = random.Random(0)
    features = np.array([[rng.gauss(0, 2)] for _ in range(20_000)])
    true_probabilities = 1 / (1 + np.exp(3 - features[:, 0]))
    labels = np.array(
        [rng.random() < probability for probability in true_probabilities]
    )
    sample_mask = labels | (np.arange(len(labels)) % 6 == 0)
    sample = Sample(pa.nulls(sample_mask.sum()), labels[sample_mask], labels.mean())
    calibration = Calibration.fit(features[sample_mask], sample, slope_penalty=0.1)
    assert np.abs(calibration(features) - true_probabilities).max() < 0.04
