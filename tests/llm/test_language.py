from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from scenelake.llm import queries
from scenelake.llm.language import (
    LanguageModel,
    codewords,
    identify_languages,
    train_language_model,
)
from tests.llm.support import documents, collect_sorted_by_id, with_clashing_columns

# Synthetic languages, each with a distinct set of syllables.
SYLLABLES = {
    "ka": ["ka", "ki", "to", "ru", "mi"],
    "schl": ["sch", "ung", "ei", "ö", "ber"],
    "eau": ["eau", "é", "oi", "que", "ment"],
    "zh": ["жи", "ны", "ко", "ст", "ра"],
    "han": ["山", "水", "日", "月", "人"],
}


def generate_language_text(language: str, count: int, seed: int = 0) -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    )


def examples(spark, rows):
    return spark.createDataFrame(rows, "lang string, text string")


@pytest.fixture(scope="module")
def training_rows(spark):
    rows = [
        (language, generate_language_text(language, 30, seed))
        for language in SYLLABLES
        for seed in range(40)
    ]
    edge_cases = [
        (None, generate_language_text("ka", 30)),
        ("empty", None),
        ("digits", "123"),
        *[("ka", generate_language_text("ka", 30))] * 50,
    ]
    return with_clashing_columns(examples(spark, rows + edge_cases))


@pytest.fixture(scope="module")
def model(training_rows):
    return train_language_model(training_rows)


@pytest.mark.parametrize("count", [2, 4, 5, 40])
def test_codeword_hamming_distance_exceeds_half_code_length(count):
    codebook = codewords(count)
    assert (
        min(np.sum(left != right) for left, right in combinations(codebook, 2))
        > codebook.shape[1] / 2
    )


def test_decoding_corrects_bit_errors_and_downweights_unreliable_bits():
    codebook = codewords(12)
    decoder = LanguageModel(
        tuple("abcdefghijkl"),
        codebook,
        np.ones(codebook.shape),
        np.zeros((2, 15)),
        np.zeros(15),
    )
    three_errors, seven_errors = (
        np.where(np.arange(codebook.shape[1]) < n_errors, -codebook, codebook)
        for n_errors in (3, 7)
    )
    assert decoder.losses(three_errors).argmin(axis=1).tolist() == list(range(12))
    assert decoder.losses(seven_errors).argmin(axis=1).tolist() != list(range(12))
    decoder.bit_weights[:, :7] = 0.01
    assert decoder.losses(seven_errors).argmin(axis=1).tolist() == list(range(12))


def test_identifies_language_of_unseen_texts(spark, model):
    assert model.languages == tuple(sorted(SYLLABLES))
    texts = [
        generate_language_text(language, 12, seed)
        for language in SYLLABLES
        for seed in range(100, 110)
    ]
    predictions = identify_languages(
        with_clashing_columns(documents(spark, texts)), model
    )
    assert collect_sorted_by_id(predictions, "lang_pred", "ambiguous") == [
        (name, False) for name in SYLLABLES for _ in range(10)
    ]


def test_prediction_uses_full_text_and_flags_even_mixtures_as_ambiguous(spark, model):
    mixtures = [
        f"{generate_language_text('ka', percent)} {generate_language_text('eau', 100 - percent)}"
        for percent in range(0, 101, 2)
    ]
    texts = [
        f"{generate_language_text('ka', 2000)} {generate_language_text('zh', 200_000)}",
        *mixtures,
    ]
    long_result, *mixed_results = collect_sorted_by_id(
        identify_languages(documents(spark, texts), model), "lang_pred", "ambiguous"
    )
    assert (long_result, mixed_results[0], mixed_results[-1]) == (
        ("zh", False),
        ("eau", False),
        ("ka", False),
    )
    assert any(ambiguous for _, ambiguous in mixed_results[15:35])


def test_texts_without_letters_are_undetermined(spark, model):
    predictions = identify_languages(
        documents(spark, [None, "", "12 ?! 🛰", "é", "é"], ids=[0, 1, 2, None, None]),
        model,
    )
    rows = collect_sorted_by_id(predictions, "lang_pred", "score")
    assert (
        rows[:3] == [("und", 0.0)] * 3
        and rows[3] == rows[4]
        and rows[3][0] in SYLLABLES
        and 0 < rows[3][1] <= 1
    )
    assert identify_languages(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0.0)), ([("ka", "kaki")], ("ka", 1.0))]
)
def test_model_handles_zero_or_one_language(spark, rows, expected):
    predictions = identify_languages(
        documents(spark, ["word"]), train_language_model(examples(spark, rows))
    )
    assert collect_sorted_by_id(predictions, "lang_pred", "score") == [expected]


def test_capped_sample_covers_all_languages_and_is_independent_of_partitioning(
    training_rows,
):
    model_a, model_b = (
        train_language_model(training_rows.repartition(n), max_examples=70)
        for n in (1, 5)
    )
    assert model_a.languages == tuple(sorted(SYLLABLES))
    assert np.array_equal(model_a.coefficients, model_b.coefficients)


def test_held_out_accuracy_on_sample_tables(spark, sample_dir):
    report = queries.document_languages(spark, sample_dir)
    eval_df = report.join(queries.read_table(spark, sample_dir, "documents"), "doc_id")
    assert eval_df.where(
        "held_out != (crc32(string(doc_id)) % 3 = 1) OR score NOT BETWEEN 0 AND 1"
    ).isEmpty()
    assert (
        eval_df.where("held_out").agg(F.avg(F.expr("int(lang = lang_pred)"))).first()[0]
        > 0.98
    )
