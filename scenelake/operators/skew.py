"""Handle data skew with hot key detection and salted joins."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scenelake.scratch import materialize, materialize_with_metric
from scenelake.session import get_task_count

# Session config keys: the maximum rows per key in a single task, and the maximum broadcast size in bytes.
HOT_KEY_ROWS_CONF = "spark.scenelake.hotKeyRows"
BROADCAST_BYTES_CONF = "spark.scenelake.broadcastBytes"

_SAMPLED_PER_HOT_KEY = 200
# Salts are hash-partitioned, so an even distribution needs several salts per task.
_SALTS_PER_TASK = 16
_SLOT_BYTES = 32
_MIN_SLOTS = 1 << 14


@dataclass(frozen=True)
class HotKeys:
    """Keys with too many rows for one task, and the salt count for each. Falsy if there are no hot keys.

    ``table`` has one row per hot key hash. If it is too large to broadcast, hashes are bucketed modulo ``slots``:
    every hot key is still salted, along with any other key that hashes to the same slot.
    """

    table: DataFrame | None = None
    slots: int | None = None

    def __bool__(self) -> bool:
        return self.table is not None

    def with_ways(
        self, df: DataFrame, keys: Sequence[str], output_column: str
    ) -> DataFrame:
        """Add the salt count for each row's key (1 for non-hot keys) without a shuffle."""
        if self.table is None:
            return df.withColumn(output_column, F.lit(1))
        joined = df.join(
            F.broadcast(self.table),
            _slot(F.xxhash64(*keys), self.slots) == F.col("_slot"),
            "left",
        )
        return joined.withColumn(
            output_column, F.coalesce("_slot_ways", F.lit(1))
        ).drop("_slot", "_slot_ways")

    def with_salt(
        self, df: DataFrame, keys: Sequence[str], salt_column: str
    ) -> DataFrame:
        """Add a salt (0 for non-hot keys), derived from a hash of the row so that task retries are deterministic."""
        return self.with_ways(df, keys, salt_column).withColumn(
            salt_column, F.pmod(F.hash(*df.columns), F.col(salt_column))
        )

    def with_every_salt(
        self, df: DataFrame, keys: Sequence[str], salt_column: str
    ) -> DataFrame:
        """Replicate each row once for every possible salt of its key."""
        return self.with_ways(df, keys, salt_column).withColumn(
            salt_column, F.explode(F.sequence(F.lit(0), F.col(salt_column) - 1))
        )


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is considered hot."""
    return int(spark.conf.get(HOT_KEY_ROWS_CONF, "100000"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, that may be broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_CONF, str(64 << 20)))


def find_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    derive: Callable[[DataFrame], DataFrame] = lambda df: df,
    max_rows: int | None = None,
) -> HotKeys:
    """Detect hot keys from a sample. The estimate only affects partitioning, never query results.

    If the keys come from an expensive row-wise transformation, pass it as ``derive`` to run it on the sample only.
    ``max_rows`` is a known upper bound on the row count. Sampling is skipped when it rules out hot keys.
    """
    threshold = get_hot_key_threshold(df.sparkSession)
    if max_rows is not None and max_rows <= threshold:
        return HotKeys()
    fraction = min(1.0, _SAMPLED_PER_HOT_KEY / threshold)
    sample_counts = (
        derive(df.sample(fraction, seed=1))
        .groupBy(F.xxhash64(*keys).alias("_slot"))
        .count()
    )
    tasks_needed = F.ceil(F.col("count") / (threshold * fraction))
    salt_count = _SALTS_PER_TASK * F.least(
        tasks_needed, F.lit(get_task_count(df))
    ).cast("int")
    hot_hashes = sample_counts.where(tasks_needed > 1).select(
        "_slot", salt_count.alias("_slot_ways")
    )
    table, hot_key_count = materialize_with_metric(hot_hashes, F.count("*"))
    max_slots = max(_MIN_SLOTS, get_broadcast_threshold(df.sparkSession) // _SLOT_BYTES)
    if hot_key_count <= max_slots:
        return HotKeys(table if hot_key_count else None)
    bucketed = table.groupBy(_slot(F.col("_slot"), max_slots).alias("_slot")).agg(
        F.max("_slot_ways").alias("_slot_ways")
    )
    return HotKeys(materialize(bucketed), max_slots)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``left`` to ``right``, which must have at most one row per key (``inner``, ``left``, ``semi`` or ``anti``).

    Hot keys are salted on the left, and only their rows on the right are replicated for every salt. Falls back to a
    plain join if there are no hot keys.
    """
    hot = find_hot_keys(left, keys) if hot is None else hot
    if not hot:
        return left.join(right, list(keys), how)
    salted = hot.with_salt(left, keys, "_salt")
    replicated = hot.with_every_salt(right, keys, "_salt")
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def _slot(key_hash: Column, slot_count: int | None) -> Column:
    return key_hash if slot_count is None else F.pmod(key_hash, F.lit(slot_count))
