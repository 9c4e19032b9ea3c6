"""Bulk changes to ledger tables, targeting the granule table by default. Each job is a single commit and is retried
if a concurrent writer modifies its table.

Requests are delivered at least once, so the ledger records each ``change_id``: in ``applied_granule_change``, or
with the full request and a reason in ``refused_granule_change``. Requests redelivered in a later run are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scenelake.functions.predicates import first_matching_label
from scenelake.functions.rules import named_violations
from scenelake.jobs.books import last_id, record_last_id
from scenelake.operators import audits, changes
from scenelake.operators.joins import Batch
from scenelake.operators.skew import HotKeys, find_hot_keys, salted_join
from scenelake.operators.windows import with_sequence
from scenelake.schemas import GRANULE, JOB, JOB_LOG, Table, build_change_table
from scenelake.scratch import materialize
from scenelake.sources.hub import Hub
from scenelake.sources.ledger import Append, Change, Ledger, Replace, retry_on_conflict

POSTED_JOB = Table.of("posted_job", change_id="bigint", id="bigint")

_ORDER = ["change_id"]


def applied_changes_table(table: Table = GRANULE) -> Table:
    """Return the table that stores the ids of the requests applied to ``table``."""
    return Table.of(f"applied_{table.name}_change", change_id="bigint")


def rejected_changes_table(table: Table = GRANULE) -> Table:
    """Return the table that stores the rejected requests for ``table``, each with its ``reason``."""
    return build_change_table(table).extended(
        f"refused_{table.name}_change", reason="string"
    )


@retry_on_conflict
def apply_changes(
    ledger: Ledger, requests: DataFrame, table: Table = GRANULE
) -> DataFrame:
    """Apply post, put and delete requests as if sequentially in ``change_id`` order. Return the updated table."""
    matched, unmatched, hot_keys = split_by_request_keys(ledger, table, requests)
    validated = materialize(
        changes.validate_requests_in_order(
            _get_unprocessed_requests(ledger, requests, table),
            matched,
            table,
            _ORDER,
            hot=hot_keys,
        )
    )
    merged = changes.merge(matched, changes.filter_accepted(validated), table, _ORDER)
    ledger.commit(
        Replace(table, unmatched.unionByName(merged)), *_verdicts(validated, table)
    )
    return ledger.read(table)


@retry_on_conflict
def change_jobs(ledger: Ledger, requests: DataFrame) -> DataFrame:
    """Apply requests keyed by ``job_id``, as in ``apply_changes``. Return the updated job table.

    Each accepted post gets the next never-used id, which is recorded in ``posted_job`` for the sender. Acceptance
    depends only on the post itself, so ids are assigned first. Jobs referenced by granules or log lines cannot be
    deleted.
    """
    pending = Batch.of(
        _get_unprocessed_requests(
            ledger, requests.withColumnRenamed("job_id", "id"), JOB
        )
    )
    is_post = F.col("op") == "post"
    posts = pending.rows.where(is_post).withColumn(
        "reason", changes.post_rejection_reason(JOB)
    )
    last_job_id = last_id(ledger, JOB)
    posts_with_ids, count = with_sequence(
        changes.filter_accepted(posts).orderBy(_ORDER), "id", last_job_id + 1
    )

    referenced_ids = (
        ledger.read(GRANULE)
        .select("downloader_job_id")
        .union(ledger.read(JOB_LOG).select("job_id"))
    )
    blocked_deletes = (
        referenced_ids.distinct()
        .toDF("id")
        .withColumns({"op": F.lit("delete"), "reason": F.lit("job_referenced")})
    )
    keyed_requests = pending.rows.where(~is_post)
    keyed_requests = salted_join(
        keyed_requests,
        blocked_deletes,
        ["id", "op"],
        hot=find_hot_keys(keyed_requests, ["id", "op"], max_rows=pending.max_rows),
    )

    prevalidated = materialize(
        changes.refused(posts).unionByName(posts_with_ids).unionByName(keyed_requests)
    )
    candidates = changes.filter_accepted(prevalidated).drop("reason")
    matched, unmatched, hot_keys = split_by_request_keys(ledger, JOB, candidates)
    validated = materialize(
        changes.validate_requests_in_order(
            candidates, matched, JOB, _ORDER, hot=hot_keys
        ).unionByName(changes.refused(prevalidated))
    )
    merged = unmatched.unionByName(
        changes.merge(matched, changes.filter_accepted(validated), JOB, _ORDER)
    )
    id_changes = [
        Append(POSTED_JOB, posts_with_ids),
        record_last_id(JOB, last_job_id + count),
    ]
    ledger.commit(Replace(JOB, merged), *id_changes, *_verdicts(validated, JOB))
    return ledger.read(JOB)


@retry_on_conflict
def insert_rows(ledger: Ledger, posts: DataFrame, table: Table = GRANULE) -> DataFrame:
    """Insert the first valid post for each new key. Return the new rows, each with its ``change_id``."""
    pending = Batch.of(_get_unprocessed_requests(ledger, posts, table))
    existing = ledger.read(table, near=pending)
    hot_keys = find_hot_keys(pending.rows, table.key, max_rows=pending.max_rows)
    validated = materialize(
        changes.validate_requests_in_order(
            pending.rows, existing, table, _ORDER, ["post"], hot_keys
        )
    )
    inserted = changes.build_insert_rows(
        changes.filter_accepted(validated), table
    ).select(*table.columns, "change_id")
    ledger.commit(Append(table, inserted), *_verdicts(validated, table))
    return inserted


@retry_on_conflict
def insert_numbered(ledger: Ledger, rows: DataFrame, table: Table) -> DataFrame:
    """Insert rows without an ``id`` into the job or log table, and return them with their assigned ids.

    The next consecutive ids are assigned in row order, and missing columns take their defaults. If any row violates a
    table constraint, ``ValueError`` is raised and nothing is inserted.
    """
    missing_fields = [
        field for field in table.value_fields if field.name not in rows.columns
    ]
    rows_with_defaults = rows.withColumns(
        {field.name: F.lit(field.default).cast(field.type) for field in missing_fields}
    )
    last_row_id = last_id(ledger, table)
    rows_with_ids, count = with_sequence(rows_with_defaults, "id", last_row_id + 1)
    if (
        violation := rows_with_ids.select(
            first_matching_label(named_violations(table.fields))
        )
        .dropna()
        .first()
    ):
        raise ValueError(f"a new row of {table.name} breaks the rule {violation[0]}")
    ledger.commit(
        Append(table, rows_with_ids), record_last_id(table, last_row_id + count)
    )
    return rows_with_ids.select(table.columns)


@retry_on_conflict
def update_rows(ledger: Ledger, puts: DataFrame, table: Table = GRANULE) -> DataFrame:
    """Update the given fields of existing rows. Return the updated rows, each with its ``requests`` count."""
    matched, unmatched, hot_keys = split_by_request_keys(ledger, table, puts)
    validated = materialize(
        changes.validate_updates(
            _get_unprocessed_requests(ledger, puts, table), matched, table, hot_keys
        )
    )
    merged = materialize(
        changes.merge(
            matched,
            changes.filter_accepted(validated),
            table,
            _ORDER,
            count_as="requests",
        )
    )
    ledger.commit(
        Replace(table, unmatched.unionByName(merged.drop("requests"))),
        *_verdicts(validated, table),
    )
    return merged.where(F.col("requests") > 0)


@retry_on_conflict
def delete_rows(ledger: Ledger, keys: DataFrame, table: Table = GRANULE) -> DataFrame:
    """Delete the rows whose key is in ``keys``. Return the updated table."""
    keys_to_delete = Batch.of(keys.select(table.key).distinct())
    ledger.commit(
        Replace(
            table,
            ledger.read(table).join(keys_to_delete.join_side(), table.key, "left_anti"),
        )
    )
    return ledger.read(table)


@retry_on_conflict
def validate_granules(ledger: Ledger, products: DataFrame) -> DataFrame:
    """Mark downloads as validated, or as INVALID so that the next backfill retries them. Return the updated table."""
    ledger.commit(
        Replace(
            GRANULE, audits.validate_granule_checksums(ledger.read(GRANULE), products)
        )
    )
    return ledger.read(GRANULE)


def validate_with_hub(ledger: Ledger, hub: Hub) -> DataFrame:
    """Run ``validate_granules`` without a catalogue, querying the hub for each unvalidated download's checksum."""
    unvalidated = ledger.read(GRANULE).where(
        (F.col("download_status") == "SUCCESS") & ~F.col("validated")
    )
    return validate_granules(ledger, materialize(hub.checksums(unvalidated)))


@retry_on_conflict
def repair_locations(ledger: Ledger, files: DataFrame, objects: DataFrame) -> DataFrame:
    """Replace placeholder locations with the actual ones where the object exists. Return one row per placeholder."""
    granules = ledger.read(GRANULE)
    repairs = Batch.of(audits.find_location_repairs(granules, files, objects))
    locations = repairs.where(F.col("repaired")).select("uuid", "s3_location")
    ledger.commit(
        Replace(GRANULE, changes.update_columns(granules, locations, GRANULE))
    )
    return repairs.rows


def split_by_request_keys(
    ledger: Ledger, table: Table, requests: DataFrame
) -> tuple[DataFrame, DataFrame, HotKeys]:
    """Return the rows matching the request keys (materialized), the unmatched rows and the hot keys.

    Hot keys have too many requests for a single task. The table is not shuffled if the key set is small.
    """
    key_counts, max_count = Batch.measured(
        requests.groupBy(table.key).count(), F.max("count")
    )
    keys = key_counts.select(*table.key)
    hot_keys = find_hot_keys(requests, table.key, max_rows=max_count or 0)
    matched = ledger.read(table, near=keys).join(
        keys.join_side(), table.key, "left_semi"
    )
    return (
        materialize(matched),
        ledger.read(table).join(keys.join_side(), table.key, "left_anti"),
        hot_keys,
    )


def _get_unprocessed_requests(
    ledger: Ledger, requests: DataFrame, table: Table
) -> DataFrame:
    return ledger.unrecorded(
        requests, applied_changes_table(table), rejected_changes_table(table)
    ).distinct()


def _verdicts(validated: DataFrame, table: Table) -> list[Change]:
    return [
        Append(applied_changes_table(table), changes.filter_accepted(validated)),
        Append(rejected_changes_table(table), changes.refused(validated)),
    ]
