"""Near-duplicate detection and removal using a self-join on the Jaccard similarity of word shingles.

1. Documents with identical shingle sets are collapsed into one set with a duplicate count.
2. The chosen-path join groups likely similar sets into candidate clusters, using only their sketches.
3. The actual shingles are compared exactly within each cluster, so there are no false positives or duplicate links.
4. The connected components of the verified links form the final clusters.

Text is lower-cased and split into words on ASCII whitespace. Only step 2 is probabilistic: it misses a pair at the
threshold with probability at most ``1 - recall``, and misses more similar pairs far less often.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scenelake.llm.chosen_path import PathPlan, find_candidate_links
from scenelake.llm.cluster_links import ComparisonSettings, find_exact_links
from scenelake.llm.frames import document_key, stage, make_text_udf, sanitized_text
from scenelake.llm.shingles import summarise
from scenelake.operators.components import find_connected_components
from scenelake.operators.joins import Batch
from scenelake.operators.skew import find_hot_keys, salted_join


@dataclass(frozen=True)
class JoinSettings:
    """Similarity criteria, target recall, and size limits for brute-force buckets and exact comparison blocks."""

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    bucket_sets: int = 512
    block_sets: int = 512
    block_shingles: int = 400_000


def cluster_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id``, ``class_id`` and ``n_links`` for each row of ``docs``.

    Two rows are linked if their similarity meets the threshold; duplicate rows are linked like any other copies.
    ``n_links`` counts a row's direct matches, and ``class_id`` is the smallest ``doc_id`` in its connected component.
    A text shorter than a shingle is treated as one shingle. Null texts and texts without words have no links.
    """
    return _assign_clusters(docs, settings).select(
        "document.doc_id", F.col("leader.doc_id").alias("class_id"), "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest ``doc_id`` (nulls last) in each cluster.

    Texts without words are all kept. Rows with the same id and text are reduced to one, chosen by its other columns.
    Texts are not shuffled as long as the dropped keys are few enough to broadcast and there are no duplicate rows.
    """
    doc_counts = (
        _assign_clusters(docs, settings)
        .groupBy("document", F.expr("document = leader").alias("leads"))
        .count()
    )
    duplicates, num_duplicated_leaders = Batch.measured(
        doc_counts.where("NOT leads OR count > 1"), F.count_if("leads")
    )
    keyed_docs = docs.select(
        document_key().alias("document"), F.struct("*").alias("row")
    )
    if num_duplicated_leaders:
        keyed_docs = keyed_docs.groupBy("document").agg(
            F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
        )
    keys_to_drop = duplicates.where(~F.col("leads")).select("document")
    return keyed_docs.join(keys_to_drop.join_side(), "document", "anti").select("row.*")


def _assign_clusters(docs: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return each row's ``document`` key, its cluster representative's key (``leader``), and ``n_links``."""
    if settings.shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    plan = PathPlan(settings.threshold, settings.recall, settings.bucket_sets)
    summary_schema = "digest binary, shingles long, sketch binary"
    summary = make_text_udf(
        "sketch", partial(summarise, settings.shingle_words), summary_schema
    )(sanitized_text())
    summaries = docs.select(document_key().alias("document"), summary.alias("summary"))
    sketches = stage(summaries.select("document", "summary.*"), "sketches")
    non_empty_docs = sketches.where("shingles > 0")
    max_rows = sketches.count()

    # This struct sorts by id in ascending order, with nulls last.
    sort_key = F.struct(F.isnull("document.doc_id").alias("is_null"), "document")
    shingle_sets = non_empty_docs.groupBy("digest", "shingles", "sketch").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("copies")
    )
    shingle_sets = stage(
        shingle_sets.withColumn("node", F.monotonically_increasing_id()), "shingle-sets"
    )

    components = find_connected_components(
        find_candidate_links(shingle_sets.select("node", "sketch"), plan)
    )
    candidate_clusters = components.union(
        components.select("root").distinct().select("root", "root")
    )
    # From here on, each set is keyed by its first document, so the smallest key in a cluster is its representative's.
    members = candidate_clusters.join(shingle_sets, "node").selectExpr(
        "first AS node", "first.document", "root", "shingles", "copies"
    )
    texts = docs.select(
        document_key().alias("document"), sanitized_text().alias("text")
    )
    comparison_settings = ComparisonSettings(
        settings.shingle_words,
        settings.threshold,
        settings.block_sets,
        settings.block_shingles,
    )
    links = stage(
        find_exact_links(Batch.of(members), texts, comparison_settings), "links"
    )

    node_attrs = shingle_sets.select(
        F.col("first").alias("node"), "digest", (F.col("copies") - 1).alias("partners")
    )
    for extra_attrs in (
        links.drop("other"),
        find_connected_components(links.drop("partners")),
    ):
        node_attrs = node_attrs.unionByName(extra_attrs, allowMissingColumns=True)
    assignments = node_attrs.groupBy("node").agg(
        F.max("digest").alias("digest"),
        F.coalesce(F.min("root"), "node")["document"].alias("leader"),
        F.sum("partners").alias("n_links"),
    )
    doc_digests = non_empty_docs.select("document", "digest")
    clustered_docs = salted_join(
        doc_digests,
        assignments,
        ["digest"],
        "inner",
        find_hot_keys(doc_digests, ["digest"], max_rows=max_rows),
    )
    empty_docs = sketches.where("shingles = 0").select(
        "document", F.col("document").alias("leader"), F.lit(0)
    )
    return clustered_docs.select("document", "leader", "n_links").union(empty_docs)
