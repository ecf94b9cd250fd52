"""Every version of each connection and actor with its validity period, merged from captured changes.

Two append-only tables are kept: the changes seen so far, and the versions of every item a batch
touched, computed anew from all of its changes. A reader takes an item's rows from the last batch that
wrote it. So a late change splits, joins or moves stored versions, while a batch writes only the items it
touches. Both tables commit per batch: a batch that was cut off is repeated, one already merged is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from syncscope.plans.storage import CommittedTable, stored, work_dir
from syncscope.plans.upsert import id_cuts, id_slice
from syncscope.sources.tables import read_table

ITEM = ["entity", "entity_id"]
STATE = ("name", "status", "tombstone")
VERSION_COLUMNS = (*ITEM, "version", *STATE, "valid_from", "valid_to")


def item_versions(changes: DataFrame) -> DataFrame:
    """The versions that captured changes amount to.

    An item's changes are ordered by changed_at, then change_id; of those at one moment the last counts. A
    change that alters none of name, status and tombstone starts no version.
    """
    at_once = changes.groupBy(*ITEM, "changed_at").agg(F.max_by(F.struct(*STATE), "change_id").alias("state"))
    in_time = Window.partitionBy(*ITEM).orderBy("changed_at")
    starts = at_once.withColumn("same", F.lag("state").over(in_time).eqNullSafe(F.col("state"))).where("not same")
    return starts.select(*ITEM, F.row_number().over(in_time).cast("long").alias("version"), "state.*",
                         F.col("changed_at").alias("valid_from"), F.lead("changed_at").over(in_time).alias("valid_to"))


class VersionHistory:
    """The stored versions under a folder, kept up by :meth:`merge`."""

    def __init__(self, path: str):
        self.changes = CommittedTable(f"{path.rstrip('/')}/changes")
        self.versions = CommittedTable(f"{path.rstrip('/')}/versions")

    def merge(self, spark: SparkSession, batch: int, changes: DataFrame) -> bool:
        """Merge a batch of changes; returns False if it was merged before. Batches come in rising order."""
        if self.versions.is_committed(spark, batch):
            return False
        self.changes.write(spark, changes, batch)
        touched = self.changes.read(spark).join(changes.select(*ITEM).distinct(), ITEM, "left_semi")
        self.versions.write(spark, item_versions(touched).withColumn("batch", F.lit(batch).cast("long")), batch)
        return True

    def read(self, spark: SparkSession) -> DataFrame | None:
        """The versions as of the last merged batch, None before the first."""
        rows = self.versions.read(spark)
        if rows is None:
            return None
        current = rows.groupBy(*ITEM).agg(F.max("batch").alias("batch"))
        return rows.join(current, [*ITEM, "batch"], "left_semi").select(*VERSION_COLUMNS)


def metadata_versions_job(spark: SparkSession, source_dir: str, batches: int = 4, state_dir: str | None = None) -> DataFrame:
    """Merge the captured changes in ``batches`` parts, in the order in which they were written."""
    history = VersionHistory(state_dir or work_dir(spark, "versions"))
    changes = stored(spark, read_table(spark, source_dir, "metadata_changes").withColumn("id", F.monotonically_increasing_id()), "changes")
    cuts = id_cuts(changes, batches)
    for batch in range(batches):
        history.merge(spark, batch, id_slice(changes, cuts, batch).drop("id"))
    return history.read(spark)
