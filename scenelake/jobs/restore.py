"""Re-download granules that are recorded as stored but whose objects are lost. Sweeps do not retry these."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scenelake.functions.times import timestamp_lit
from scenelake.jobs.transfer import (
    Transfer,
    granule_updates,
    is_stored,
    verified_outcome,
)
from scenelake.operators.audits import find_granules_with_lost_objects
from scenelake.operators.joins import Batch
from scenelake.schemas import BUCKET_OBJECT, GRANULE
from scenelake.scratch import materialize
from scenelake.settings import RunClock
from scenelake.sources.ledger import Ledger, Upsert


def restore_objects(
    ledger: Ledger, transfer: Transfer, products: DataFrame, clock: RunClock
) -> DataFrame:
    """Restore objects that the ledger's bucket listing shows as lost. Returns the updated granules with ``finding``.

    Each file is written to its granule's recorded location, unless it fails the published checksum (INVALID) or cannot
    be transferred (ERROR); later sweeps retry those. Restored objects are read back and upserted into the listing, so
    a rerun finds nothing to restore. Both tables are updated in one commit.
    """
    lost = Batch.of(
        find_granules_with_lost_objects(
            ledger.read(GRANULE), ledger.read(BUCKET_OBJECT)
        )
    )
    checksums = products.select("uuid", F.col("checksum").alias("published_checksum"))
    requests = Batch.of(
        lost.look_up(checksums, ["uuid"]).withColumn("location", F.col("s3_location"))
    )
    updates = granule_updates(clock) | {
        "download_status": verified_outcome(),
        "validated": (is_stored() & F.col("receipt.verified")).eqNullSafe(True),
    }
    updated = materialize(
        transfer.fetch(requests)
        .withColumns(updates)
        .select(*GRANULE.columns, "finding")
    )
    restored = updated.where(F.col("download_status") == "SUCCESS").select(
        F.col("s3_location").alias("object_path")
    )
    listing_updates = transfer.store.inspect(restored).withColumn(
        "modified_at", timestamp_lit(clock.now())
    )
    ledger.commit(Upsert(GRANULE, updated), Upsert(BUCKET_OBJECT, listing_updates))
    return updated
