from dataclasses import replace
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from scenelake.llm import queries
from scenelake.llm.quality import (
    FtrlProximal,
    TrainingSettings,
    drop_low_quality,
    score_quality,
    train_quality_model,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_id,
    with_clashing_columns,
    words,
)

VOCABULARY = words(200, seed=1)
FAST_TRAINING_SETTINGS = TrainingSettings(min_updates=1000, hash_bits=16)


def good(seed: int, count: int = 60) -> str:
    return " ".join(f"{word} the" for word in Random(seed).choices(VOCABULARY, k=count))


def junk(seed: int, count: int = 60) -> str:
    """Generate deliberately corrupted synthetic text."""
    return " ".join(
        f"{word.upper()}!!" for word in Random(seed).choices(VOCABULARY, k=count)
    )


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def training_tables(spark):
    texts = [
        *((junk, good)[doc_id % 2](doc_id) for doc_id in range(80)),
        None,
        good(3),
        "no id",
    ]
    docs = documents(spark, texts, ids=[*range(81), 3, None])
    label_rows = [(doc_id, doc_id % 2) for doc_id in range(81)] + [
        (1, 1),
        (2, None),
        (4, 7),
        (None, 1),
        (999, 0),
    ]
    return with_clashing_columns(docs), with_clashing_columns(labels(spark, label_rows))


@pytest.fixture(scope="module")
def model(training_tables):
    return train_quality_model(*training_tables, FAST_TRAINING_SETTINGS)


def test_ftrl_without_regularisation_matches_adagrad():
    settings = TrainingSettings(hash_bits=3, alpha=0.5, beta=1.0, l1=0, l2=0)
    rng = np.random.default_rng(0)
    learner = FtrlProximal(settings)
    weights = np.zeros(8)
    squared_grad_sum = np.zeros(8)
    for features in rng.normal(size=(200, 8)):
        label = float(features[0] > features[1])
        learner.update(np.arange(8), features, label)
        gradient = (1 / (1 + np.exp(-weights @ features)) - label) * features
        squared_grad_sum += gradient**2
        weights -= (
            settings.alpha / (settings.beta + np.sqrt(squared_grad_sum)) * gradient
        )
    assert learner.weights() == pytest.approx(weights)


def test_l1_penalty_zeroes_uninformative_feature_weights():
    learner = FtrlProximal(TrainingSettings(hash_bits=5, l1=2.0))
    for features in np.random.default_rng(0).normal(size=(300, 32)) * [1, *[0.05] * 31]:
        learner.update(np.arange(32), features, float(features[0] > 0))
    assert np.flatnonzero(learner.weights()).tolist() == [0]


def test_classifies_unseen_documents_using_full_text(spark, model):
    texts = [
        good(100),
        junk(101),
        f"{good(102, 500)} {junk(103, 150_000)}",
        f"{junk(104, 500)} {good(105, 150_000)}",
    ]
    assert model.examples == 81
    assert collect_sorted_by_id(
        score_quality(documents(spark, texts), model), "predicted"
    ) == [1, 0, 0, 1]


def test_scores_edge_case_texts_and_treats_null_as_empty(spark, model):
    scores = collect_sorted_by_id(
        score_quality(with_clashing_columns(documents(spark, EDGE_CASE_TEXTS)), model),
        "score",
    )
    assert (
        all(0 <= score <= 1 for score in scores) and scores[0] == scores[1] == scores[2]
    )
    assert score_quality(documents(spark, []), model).collect() == []


def test_drop_low_quality_preserves_good_rows_duplicates_and_columns(spark, model):
    docs = with_clashing_columns(
        documents(
            spark, [good(100), good(100), good(102), junk(101)], ids=[1, 1, None, 1]
        )
    )
    assert drop_low_quality(docs, model).collect() == docs.collect()[:3]


def test_sharded_training_on_capped_sample_is_independent_of_partitioning(
    spark, training_tables
):
    settings = replace(FAST_TRAINING_SETTINGS, max_examples=60, shard_examples=20)
    model_a, model_b = (
        train_quality_model(*(df.repartition(n) for df in training_tables), settings)
        for n in (1, 5)
    )
    assert model_a.examples == 60 and model_a.weights == pytest.approx(model_b.weights)
    assert collect_sorted_by_id(
        score_quality(documents(spark, [good(100), junk(101)]), model_a), "predicted"
    ) == [1, 0]


def test_model_trained_without_labels_keeps_all_rows(spark):
    docs = documents(spark, [junk(1), None])
    assert (
        drop_low_quality(
            docs, train_quality_model(docs, labels(spark, []), FAST_TRAINING_SETTINGS)
        ).count()
        == 2
    )


def test_held_out_accuracy_on_sample_tables(spark, sample_dir):
    eval_df = queries.quality_scores(spark, sample_dir).join(
        queries.read_table(spark, sample_dir, "labels"), "doc_id"
    )
    assert eval_df.where(
        "held_out != (crc32(string(doc_id)) % 4 = 2) OR predicted != int(score >= 0.7)"
    ).isEmpty()
    recalls = (
        eval_df.where("held_out")
        .groupBy("quality")
        .agg(F.avg(F.expr("int(predicted = quality)")))
        .collect()
    )
    assert len(recalls) == 2 and all(recall > 0.9 for _, recall in recalls)


def test_held_out_labels_do_not_leak_into_training(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.001"
    flipped_quality = F.expr("if(crc32(string(doc_id)) % 4 = 2, 1 - quality, quality)")
    corrupted_labels = queries.read_table(spark, data_dir, "labels").withColumn(
        "quality", flipped_quality
    )
    corrupted_labels.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    assert np.array_equal(
        *(
            queries.quality_model(spark, path).weights
            for path in (data_dir, str(tmp_path))
        )
    )
