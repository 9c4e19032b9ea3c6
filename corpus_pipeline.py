"""Five-stage pipeline that turns raw documents into a training sequence layout.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Every stage except the
last preserves its input columns. Null ids, null or empty text and duplicate rows are handled as documented by each
operator, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scenelake.llm import queries
from scenelake.llm.decontamination import drop_contaminated
from scenelake.llm.frames import temp_column_name, stage
from scenelake.llm.near_duplicates import drop_near_duplicates
from scenelake.llm.quality import drop_low_quality
from scenelake.llm.secret_scan import redact_secrets


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on the labelled documents in ``sf_dir``. No-op if there are none."""
    return drop_low_quality(docs, queries.quality_model(spark, sf_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or a shorter item in full."""
    return drop_contaminated(docs, queries.read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars`` for modified documents. No rows are dropped."""
    if "n_chars" not in docs.columns:
        return redact_secrets(docs)
    original_text_col = temp_column_name()
    redacted_df = redact_secrets(docs.withColumn(original_text_col, F.col("text")))
    redacted_length = F.length("text").cast(docs.schema["n_chars"].dataType)
    n_chars = F.when(
        F.col("text") != F.col(original_text_col), redacted_length
    ).otherwise(F.col("n_chars"))
    return redacted_df.withColumn("n_chars", n_chars).drop(original_text_col)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a 4,096-token sequence."""
    return queries.build_sequence_layout(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", decontaminate),
    ("secret_scan", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared directory."""
    docs = queries.read_documents(spark, sf_dir)
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), name)
    return docs
