"""Bulk insert, update, upsert and delete requests for a keyed table.

A request has an ``op`` (``post``, ``put``, ``upsert`` or ``delete``), the table's columns, and ``given_fields``,
which lists the columns to set; a provided value may be an explicit null. Requests are first validated, which adds
``reason`` (null if accepted), and the accepted ones are then merged. Both steps are equivalent to applying the
requests sequentially, but neither iterates over a key's requests in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scenelake.functions.predicates import all_matching_labels, first_matching_label
from scenelake.functions.rules import (
    constraint_violations,
    violates_constraints,
    named_violations,
)
from scenelake.operators.joins import Batch, broadcast_if_small
from scenelake.operators.skew import HotKeys, find_hot_keys, salted_join
from scenelake.operators.windows import with_earlier_max
from scenelake.schemas import GRANULE, Field, Table

REQUEST_OPS = ("post", "put", "delete")


def validate_requests_in_order(
    requests: DataFrame,
    target: DataFrame,
    table: Table,
    order_by: Sequence[str],
    allowed_ops: Sequence[str] = REQUEST_OPS,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Validate requests as if applied sequentially in ``order_by`` order. The ordering values must be unique.

    Two running maxima determine whether a row exists when a request is applied: the latest preceding request that
    could have created it and the latest preceding delete. A third tracks repairs, since an invalid target row
    rejects updates until one fixes all of its invalid fields.
    """
    invalid_fields = all_matching_labels(
        {field.name: violates_constraints(field) for field in table.value_fields}
    )
    hot = find_hot_keys(requests, table.key) if hot is None else hot
    joined = salted_join(
        requests,
        target.select(*table.key, invalid_fields.alias("stored_faults")),
        table.key,
        hot=hot,
    )

    op, sort_key = F.col("op"), F.struct(*order_by)
    is_valid = F.col("flaw").isNull()
    repairs_row = F.forall(
        "stored_faults", lambda name: F.array_contains(_given_fields(), name)
    )
    violation = F.when(~op.isin(*allowed_ops), "op_unknown").when(
        op != "delete", first_matching_label(_key_and_value_violations(table))
    )
    history = with_earlier_max(
        joined.withColumns(
            {
                "flaw": violation,
                "lack": first_matching_label(_missing_fields(table)),
                "mends": repairs_row,
            }
        ),
        table.key,
        order_by,
        {
            "last_create": F.when(
                is_valid & op.isin("post", "upsert") & F.col("lack").isNull(), sort_key
            ),
            "last_delete": F.when(is_valid & (op == "delete"), sort_key),
            "mended": F.when(
                is_valid & op.isin("put", "upsert") & F.col("mends"), True
            ),
        },
        hot,
    )

    original_exists = F.col("stored_faults").isNotNull() & F.col("last_delete").isNull()
    was_created = F.coalesce(
        F.col("last_create") > F.col("last_delete"), F.col("last_create").isNotNull()
    )
    row_exists = original_exists | was_created
    still_invalid = (
        original_exists
        & (F.size("stored_faults") > 0)
        & F.col("mended").isNull()
        & ~F.col("mends")
    )
    reason = (
        F.when(~is_valid, F.col("flaw"))
        .when(op.isin("put", "delete") & ~row_exists, "key_unknown")
        .when(~row_exists, F.col("lack"))
        .when(op == "post", "key_taken")
        .when((op != "delete") & still_invalid, "stored_row_invalid")
    )
    resolved_op = F.when(op != "upsert", op).when(row_exists, "put").otherwise("post")
    return history.withColumns({"reason": reason, "op": resolved_op}).select(
        *requests.columns, "reason"
    )


def validate_updates(
    requests: DataFrame, target: DataFrame, table: Table, hot: HotKeys | None = None
) -> DataFrame:
    """Validate each ``put`` request independently, checking its key and provided values."""
    joined = salted_join(
        requests,
        target.select(*table.key, F.lit(True).alias("is_stored")),
        table.key,
        hot=hot,
    )
    reasons = {
        "key_unknown": F.col("is_stored").isNull(),
        **_given_field_violations(table),
    }
    return joined.select(
        *requests.columns, first_matching_label(reasons).alias("reason")
    )


def post_rejection_reason(table: Table) -> Column:
    """Return the rejection reason for a post's non-key fields, or null if they are valid."""
    return first_matching_label(_given_field_violations(table) | _missing_fields(table))


def filter_accepted(validated: DataFrame) -> DataFrame:
    """Return the requests that passed validation."""
    return validated.where(F.col("reason").isNull())


def refused(validated: DataFrame) -> DataFrame:
    """Return the rejected requests, each with its ``reason``."""
    return validated.where(F.col("reason").isNotNull())


def build_insert_rows(posts: DataFrame, table: Table) -> DataFrame:
    """Build the rows to insert from posts, keeping provided fields and setting the rest to their defaults."""
    return posts.withColumns(
        {field.name: _value_or_default(field) for field in table.value_fields}
    )


def merge(
    target: DataFrame,
    requests: DataFrame,
    table: Table,
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Merge accepted requests into ``target``. ``count_as`` names an optional column for each row's request count.

    Each column takes its value from the last request that sets it. A post sets every column.
    """
    op = F.col("op")

    def get_latest_update(field: Field) -> Column:
        sets_field = (op == "post") | ((op == "put") & _is_field_given(field))
        return F.max(
            F.when(
                sets_field, F.struct(*order_by, _value_or_default(field).alias("value"))
            )
        ).alias(f"new_{field.name}")

    def resolve_value(field: Field) -> Column:
        update = F.col(f"new_{field.name}")
        return (
            F.when(update.isNotNull(), update["value"])
            .otherwise(F.col(field.name))
            .alias(field.name)
        )

    net_changes = requests.groupBy(*table.key).agg(
        F.max_by(op == "delete", F.struct(*order_by)).alias("deleted"),
        F.count("*").alias("request_count"),
        *(get_latest_update(field) for field in table.value_fields),
    )
    active_rows = net_changes.join(target, table.key, "full").where(
        ~F.col("deleted").eqNullSafe(True)
    )
    count_columns = (
        [F.coalesce("request_count", F.lit(0)).alias(count_as)] if count_as else []
    )
    return active_rows.select(
        *table.key,
        *(resolve_value(field) for field in table.value_fields),
        *count_columns,
    )


def update_columns(target: DataFrame, batch: Batch, table: Table) -> DataFrame:
    """Overwrite columns of matching ``target`` rows with values from ``batch`` (one row per key), including nulls."""
    value_columns = [name for name in batch.rows.columns if name not in table.key]
    new_values = batch.join_side().select(
        *table.key, F.struct(*value_columns).alias("new")
    )
    updates = {
        name: F.when(F.isnull("new"), F.col(name)).otherwise(F.col("new")[name])
        for name in value_columns
    }
    return (
        target.join(new_values, table.key, "left")
        .withColumns(updates)
        .select(table.columns)
    )


def find_granule_rule_violations(
    requests: DataFrame, granules: DataFrame, jobs: DataFrame
) -> DataFrame:
    """Return one row per granule request and violated rule, without applying any request."""
    op = F.col("op")
    is_post = op == "post"
    violations = _key_and_value_violations(GRANULE)
    value_rules = {
        "title_null": violations["title_null"],
        "validated_null": violations["validated_null"],
        "title_long": violations["title_long"],
        "checksum_long": violations["checksum_long"],
        "location_long": violations["s3_location_long"],
        "status_invalid": violations["download_status_null"]
        | violations["download_status_invalid"],
    }
    row_rules = {
        "op_unknown": ~op.isin(*REQUEST_OPS),
        "uuid_null": violations["uuid_null"],
        "uuid_long": violations["uuid_long"],
        "title_missing": is_post & _missing_fields(GRANULE)["title_missing"],
        **{
            name: op.isin("post", "put") & is_violated
            for name, is_violated in value_rules.items()
        },
    }

    def report_violations(rows: DataFrame, rules: dict[str, Column]) -> DataFrame:
        return rows.select(
            "change_id",
            F.explode(all_matching_labels(rules)).alias("rule_name"),
            "uuid",
        )

    sets_job_id = op.isin("post", "put") & _is_field_given(
        GRANULE.field("downloader_job_id")
    )
    job_refs = requests.where(sets_job_id).select(
        "change_id", "uuid", F.col("downloader_job_id").alias("id")
    )
    unknown_jobs = job_refs.dropna(subset="id").join(
        broadcast_if_small(jobs.select("id")), "id", "left_anti"
    )

    posts = requests.where(is_post).select("change_id", "uuid").dropna().distinct()
    first_posts = posts.groupBy("uuid").agg(F.min("change_id").alias("first_post"))
    key_lookup = first_posts.join(
        granules.select("uuid", F.lit(True).alias("taken")), "uuid", "left"
    )
    key_rules = {
        "key_taken": F.col("taken"),
        "key_repeated": F.col("change_id") > F.col("first_post"),
    }

    distinct_violations = (
        report_violations(requests, row_rules)
        .union(report_violations(unknown_jobs, {"job_unknown": F.lit(True)}))
        .distinct()
    )
    return distinct_violations.union(
        report_violations(salted_join(posts, key_lookup, ["uuid"], "inner"), key_rules)
    )


def _given_fields() -> Column:
    return F.coalesce(F.array_compact("given_fields"), F.array().cast("array<string>"))


def _is_field_given(field: Field) -> Column:
    return F.array_contains("given_fields", field.name).eqNullSafe(True)


def _value_or_default(field: Field) -> Column:
    return F.when(_is_field_given(field), F.col(field.name)).otherwise(
        F.lit(field.default)
    )


def _given_field_violations(table: Table) -> dict[str, Column]:
    return {
        f"{field.name}_{kind}": _is_field_given(field) & is_violated
        for field in table.value_fields
        for kind, is_violated in constraint_violations(field).items()
    }


def _key_and_value_violations(table: Table) -> dict[str, Column]:
    """Return the violation conditions for a request's key and provided values."""
    return named_violations(table.fields[: table.key_size]) | _given_field_violations(
        table
    )


def _missing_fields(table: Table) -> dict[str, Column]:
    """Return conditions that flag omitted required columns with no default, which prevent an insert."""
    required_fields = [
        field
        for field in table.value_fields
        if field.required and field.default is None
    ]
    return {
        f"{field.name}_missing": ~_is_field_given(field) for field in required_fields
    }
