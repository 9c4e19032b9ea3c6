"""Pagination traversal for feed reads, used to find the resume offset of an incomplete read.

A reader starts at offset 0 and advances by each page's item count, so traversal is sequential. To spread a long read
across tasks, its offsets are split into blocks. Each block is traversed from every entry offset that a page in an
earlier block points to, and the resulting segments are then chained, one per block. A block holds at most
``block_size`` pages, and totals have at most nine digits, which bounds the number of blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scenelake.operators.feed_audit import READ_KEY
from scenelake.scratch import materialize
from scenelake.sources.feed import is_entry

BLOCK_SIZE = 16_384

_TAKEN, _PASSED_OVER = b"1", b"0"


def traverse_pagination(parsed: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Return each read's outcome (COMPLETE, BROKEN, EMPTY), visited page count, next offset and distinct UUID count."""
    offset = F.col("start_offset").cast("bigint")
    stop = F.col("stop")
    pages = materialize(
        parsed.select(
            *READ_KEY,
            "page_id",
            "total_results",
            offset.alias("start"),
            (offset + F.array_size("items")).alias("stop"),
            F.filter("items", is_entry)["id"].alias("uuids"),
        )
    )
    step = F.struct("start", "stop", (stop >= F.col("total_results")).alias("done"))
    steps = (
        pages.where((stop > F.col("start")) & (F.col("start") >= 0))
        .groupBy(*READ_KEY, "start")
        .agg(F.min("page_id").alias("page_id"), F.min_by(step, "page_id").alias("step"))
    )
    segments = materialize(_traverse_blocks(steps, block_size))

    segment = F.struct("start", "stop", "done", F.col("start").alias("label"))
    traversals = segments.groupBy(*READ_KEY).agg(
        _follow_offsets(F.array_sort(F.collect_list(segment)), F.lit(0)).alias("walk")
    )
    visited_segments = traversals.select(
        *READ_KEY, "walk.stop", "walk.done", F.explode("walk.taken").alias("start")
    )
    visited_pages = visited_segments.join(
        segments.select(*READ_KEY, "start", "taken"), [*READ_KEY, "start"]
    ).select(
        F.explode("taken").alias("page_id"), F.col("stop").alias("next_offset"), "done"
    )

    is_visited = F.col("next_offset").isNotNull()
    page_uuids = pages.join(visited_pages, "page_id", "left").select(
        *READ_KEY,
        "next_offset",
        "done",
        F.posexplode_outer(F.when(is_visited, F.col("uuids"))).alias("place", "uuid"),
    )
    return page_uuids.groupBy(*READ_KEY).agg(
        F.when(F.max("done"), "COMPLETE")
        .when(F.max(is_visited), "BROKEN")
        .otherwise("EMPTY")
        .alias("ending"),
        F.count_if(is_visited & (F.coalesce("place", F.lit(0)) == 0)).alias(
            "pages_walked"
        ),
        F.coalesce(F.max("next_offset"), F.lit(0)).alias("next_offset"),
        F.count_distinct("uuid").alias("distinct_uuids"),
    )


def _traverse_blocks(steps: DataFrame, block_size: int) -> DataFrame:
    """Traverse each block from every entry offset, returning the exit or final offset and the pages visited."""
    start = F.col("step.start")
    stop = F.col("step.stop")
    current_block = F.floor(start / block_size)
    next_block = F.floor(stop / block_size)
    labelled_step = F.col("step").withField("label", F.col("page_id"))
    current_block_row = F.struct(
        current_block.alias("block"),
        labelled_step.alias("step"),
        F.when(start == 0, start).alias("way_in"),
    )
    next_block_row = F.struct(
        next_block.alias("block"), F.lit(None).alias("step"), stop.alias("way_in")
    )
    exits_block = (next_block != current_block) & ~F.col("step.done")
    return (
        steps.select(
            *READ_KEY,
            F.inline(
                F.when(
                    exits_block, F.array(current_block_row, next_block_row)
                ).otherwise(F.array(current_block_row))
            ),
        )
        .groupBy(*READ_KEY, "block")
        .agg(
            F.array_sort(F.collect_list("step")).alias("steps"),
            F.collect_set("way_in").alias("ways_in"),
        )
        .select(*READ_KEY, "steps", F.explode("ways_in").alias("start"))
        .select(
            *READ_KEY,
            "start",
            F.inline(F.array(_follow_offsets(F.col("steps"), F.col("start")))),
        )
    )


def _follow_offsets(steps: Column, start: Column) -> Column:
    """Follow offset-sorted steps from ``start``, returning the final offset, done flag and visited labels (``taken``).

    Spark copies the accumulator at every step, so it stores one byte per step and labels are resolved at the end.
    """

    def build_state(stop: Column, done: Column, visited_mask: Column) -> Column:
        return F.struct(
            stop.alias("stop"), done.alias("done"), visited_mask.alias("marks")
        )

    def advance(acc: Column, step: Column) -> Column:
        visited_state = build_state(
            step["stop"], step["done"], F.concat(acc["marks"], F.lit(_TAKEN))
        )
        skipped_state = build_state(
            acc["stop"], acc["done"], F.concat(acc["marks"], F.lit(_PASSED_OVER))
        )
        return F.when(
            ~acc["done"] & (step["start"] == acc["stop"]), visited_state
        ).otherwise(skipped_state)

    def finish(acc: Column) -> Column:
        visited_steps = F.filter(
            steps,
            lambda _, index: acc["marks"].substr(index + 1, F.lit(1)) == F.lit(_TAKEN),
        )
        return F.struct(
            acc["stop"].alias("stop"),
            acc["done"].alias("done"),
            visited_steps["label"].alias("taken"),
        )

    return F.aggregate(
        steps,
        build_state(start.cast("bigint"), F.lit(False), F.lit(b"")),
        advance,
        finish,
    )
