import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from scenelake.llm import queries
from scenelake.llm.frames import stage
from tests.llm.support import with_clashing_columns
from tests.support import collect_by_key

# Dummy value for testing, not a real credential.
SECRET = "Zx81kQpW4mT7vLc2Hn9Rb5Yd"


def run_stages(spark, docs, data_dir):
    results = {}
    for name, apply in corpus_pipeline.STAGES:
        docs = results[name] = stage(apply(spark, docs, data_dir), name)
    return results


def test_each_stage_affects_only_its_target_documents(spark, sample_dir):
    corpus, labels = (
        queries.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    uncontaminated_df = queries.benchmark_contamination(spark, sample_dir).where(
        "NOT contaminated AND n_words > 300"
    )
    clean_df = corpus.join(labels.where("quality = 1"), "doc_id", "semi").join(
        uncontaminated_df, "doc_id", "semi"
    )
    texts = sorted(
        {
            row["text"][:40]: row["text"]
            for row in clean_df.where("text NOT RLIKE '[0-9]'").collect()
        }.values()
    )
    benchmark_text = queries.read_table(spark, sample_dir, "benchmark").first()["text"]
    cases = {
        "clean": texts[0],
        "junk": " ".join(f"{word.upper()}!!" for word in texts[10].split()),
        "copy": texts[0],
        "near copy": texts[0] + " one more line",
        "quotes": f"{texts[20]} {benchmark_text}",
        "leaks": f"{texts[30]} {SECRET}",
        "null": None,
        "empty": "",
    }
    rows = [
        (doc_id, text, None, source, len(text or ""))
        for doc_id, (source, text) in enumerate(cases.items())
    ]
    docs = with_clashing_columns(spark.createDataFrame([*rows, rows[0]], corpus.schema))
    *stage_outputs, packed = run_stages(spark, docs, sample_dir).values()

    assert all(df.dtypes == docs.dtypes for df in stage_outputs)
    remaining = [
        {row["source"] for row in df.collect()} - {"null", "empty"}
        for df in (docs, *stage_outputs)
    ]
    dropped = [before - after for before, after in zip(remaining, remaining[1:])]
    assert dropped == [{"junk"}, {"copy", "near copy"}, {"quotes"}, set()]
    final = collect_by_key(stage_outputs[-1], "source")
    assert (final["clean"]["text"], final["leaks"]["text"]) == (
        texts[0],
        f"{texts[30]} [REDACTED]",
    )
    assert final["leaks"]["n_chars"] == len(final["leaks"]["text"])
    assert collect_by_key(packed.where("start = 0"), "doc_id").keys() == {
        row["doc_id"] for row in final.values()
    }


@pytest.mark.parametrize("apply", [apply for _, apply in corpus_pipeline.STAGES])
def test_each_stage_handles_empty_table_and_all_null_row(spark, data_root, apply):
    data_dir = f"{data_root}/sf0.001"
    schema = queries.read_table(spark, data_dir, "documents").schema
    assert apply(spark, spark.createDataFrame([], schema), data_dir).collect() == []
    rows = (
        apply(spark, spark.createDataFrame([[None] * len(schema)], schema), data_dir)
        .select("doc_id")
        .collect()
    )
    assert rows == [(None,)] or (
        apply is corpus_pipeline.keep_good_quality and rows == []
    )


def test_pipeline_packs_most_sample_documents_and_excludes_contaminated(
    spark, sample_dir
):
    packed = corpus_pipeline.run(spark, sample_dir)
    packed_docs = packed.groupBy("doc_id", "doc_tokens").agg(
        F.sum("length").alias("placed")
    )
    assert packed_docs.where("placed != doc_tokens").isEmpty()
    assert (
        0.7
        < packed_docs.count()
        / queries.read_table(spark, sample_dir, "documents").count()
        < 0.9
    )
    assert packed_docs.join(
        queries.benchmark_contamination(spark, sample_dir).where("contaminated"),
        "doc_id",
    ).isEmpty()
