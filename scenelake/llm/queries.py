"""Queries that run each operator with its production settings on the full tables in a data directory.

The directory contains ``documents``, ``benchmark``, ``labels``, ``pages`` and ``conversations`` as ``NAME.parquet``.
Reports contain counts and digests instead of text, so that two runs or two corpora can be compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scenelake.llm.chat import PartVisitor, format_conversations, text_parts
from scenelake.llm.decontamination import find_contamination
from scenelake.llm.language import identify_languages, train_language_model
from scenelake.llm.near_duplicates import cluster_near_duplicates
from scenelake.llm.packing import SequenceLimits, pack_examples
from scenelake.llm.quality import QualityModel, score_quality, train_quality_model
from scenelake.llm.repeats import remove_repeats
from scenelake.llm.repetition import evaluate_repetition
from scenelake.llm.tokenization import tokenize_and_chunk
from scenelake.llm.url_filter import SiteRule, UrlPolicy, judge_urls
from scenelake.sources.tables import has_low_scan_parallelism

END_OF_DOCUMENT = 2

SITE_RULES = (
    SiteRule("block", "net", "/"),
    SiteRule("allow", "example.net", "/en/"),
    SiteRule("block", "example.com", "/de/"),
    SiteRule("allow", "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from the data directory."""
    return spark.read.parquet(_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning by id if there are too few files to use all cores."""
    docs = read_table(spark, data_dir, "documents")
    if has_low_scan_parallelism(spark, _path(data_dir, "documents")):
        return docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return docs


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document are covered by benchmark 10-grams, and which items they match."""
    contamination = find_contamination(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        _array_size("hit_words").alias("n_hit"),
        _array_size("item_ids").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeats of 400 bytes or more, and report each document's removed size and a digest of the rest.

    ``n_repeated_words`` counts the words in repeated passages of over 50 words, including those too short to remove.
    """
    repeated_word_count = F.aggregate(
        "repeated_words",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span.end - span.start,
    )
    return remove_repeats(read_documents(spark, data_dir), min_words=51).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        _array_size("removed").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        repeated_word_count.alias("n_repeated_words"),
    )


def repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's repetition metrics and whether it passes the filter."""
    evaluated = evaluate_repetition(read_documents(spark, data_dir))
    return evaluated.withColumn("broken_rules", F.array_join("broken_rules", ","))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's cluster and its number of matches with a word 5-gram Jaccard similarity of 0.8 or more."""
    return cluster_near_duplicates(read_documents(spark, data_dir))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each page's URL is allowed, and which rule or pattern matched."""
    return judge_urls(read_table(spark, data_dir, "pages"), UrlPolicy(SITE_RULES))


def chat_round_trip(
    conversations: DataFrame, visitor: PartVisitor = PartVisitor()
) -> DataFrame:
    """Format plain-text turns, parse the text and loss mask back, and report counts and digests per conversation.

    SHA-256 digests cannot be merged, so the segments of a split conversation are collected into one row for hashing.
    All other conversations are hashed in the task that formatted them.
    """
    segments = format_conversations(
        conversations.withColumn("parts", text_parts(F.col("text"))), visitor
    )
    parsed = segments.withColumns(
        {
            "turns": visitor.template.read_turns(F.col("text")),
            "loss": F.array_join(
                visitor.template.read_spans(F.col("text"), F.col("loss_spans")), ""
            ),
        }
    )
    transcript = F.array_join(
        F.transform(
            "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
        ),
        "",
    )

    def aggregate_digest(text: Column) -> Column:
        text_or_digest = F.when(F.col("is_split"), text).otherwise(F.sha2(text, 256))
        concatenated = F.array_join(
            F.sort_array(
                F.collect_list(F.struct("segment", text_or_digest.alias("text")))
            )["text"],
            "",
        )
        return F.when(F.col("is_split"), F.sha2(concatenated, 256)).otherwise(
            concatenated
        )

    report = parsed.groupBy("conv_id", "is_split").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        aggregate_digest(transcript).alias("turns_sha256"),
        F.sum(F.length("loss")).alias("loss_chars"),
        aggregate_digest(F.col("loss")).alias("loss_sha256"),
        F.sum(F.length("text")).alias("formatted_chars"),
        F.sum(F.size("attachments")).alias("n_attachments"),
        F.sum("attachment_tokens").alias("attachment_tokens"),
    )
    return report.drop("is_split")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are held out of training for evaluation."""
    is_holdout = _in_fold(1, of=3)
    model = train_language_model(
        read_table(spark, data_dir, "documents").where(~is_holdout)
    )
    predictions = identify_languages(read_documents(spark, data_dir), model)
    return predictions.select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the ``labels`` table, holding out a quarter for evaluation."""
    labels = read_table(spark, data_dir, "labels").where(~_is_quality_holdout())
    return train_quality_model(read_table(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's probability of being labelled high quality, and whether it is at least 0.7."""
    scored = score_quality(
        read_documents(spark, data_dir), quality_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", _is_quality_holdout().alias("held_out"), "score", "predicted"
    )


def build_sequence_layout(
    docs: DataFrame,
    tokenizer: str | None = None,
    limits: SequenceLimits = SequenceLimits(),
) -> DataFrame:
    """Place each document chunk in a training sequence. Token ids are reduced to a CRC-32 to avoid shuffling them."""
    chunks = tokenize_and_chunk(
        docs, min(limits.tokens, limits.loss_tokens), END_OF_DOCUMENT, tokenizer
    )
    chunk_metadata = chunks.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_examples(chunk_metadata, ["doc_id", "start", "ids_crc32"], limits)


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return the layout of all documents packed into 4,096-token sequences."""
    return build_sequence_layout(read_documents(spark, data_dir), tokenizer)


def _path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _array_size(array_col: Column | str) -> Column:
    return F.size(array_col).cast("long")


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC-32 of the id string, modulo ``of``, equals ``fold``. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _is_quality_holdout() -> Column:
    return _in_fold(2, of=4)
