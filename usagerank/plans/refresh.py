"""Incrementally refresh per-user features as new log rows arrive."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    concat_ws,
    count_if,
    isnull,
    xxhash64,
)

from usagerank.errors import InvalidInput
from usagerank.operators.reshape import union_tagged
from usagerank.operators.skew import HeavyKeys
from usagerank.plans.features import (
    NO_HEAVY_USERS,
    PIVOTS,
    FeatureLayout,
    Logs,
    build_feature_matrix,
)
from usagerank.plans.telecom import SPECS, with_time_columns
from usagerank.runtime import materialize
from usagerank.sources import files
from usagerank.sources.versioned import AppendTable, UpsertTable, KeyFilter

BATCHES_PER_SNAPSHOT = 16

# Once this fraction of users in the affected buckets has changed, filtering and materializing
# their rows costs more than aggregating the entire buckets.
WHOLE_BUCKET_SHARE = 0.5

_STORED_COLUMNS = list(
    dict.fromkeys(name for spec in SPECS.values() for name in spec.columns)
)


class LogHistory:
    """The full log history, with decoded times and only the columns needed for features.

    Exact medians and distinct counts cannot be updated incrementally, so users with new rows are
    recomputed from this history. Only the buckets containing those users are read.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = AppendTable(spark, path, "uid", BATCHES_PER_SNAPSHOT)

    def append(
        self, rows: DataFrame, batch_id: int, notes: Any = None, size: int | None = None
    ) -> None:
        """Append rows from all three logs, tagged by ``channel``, as a single batch."""
        projected_df = with_time_columns(rows).select(
            "channel", "load_day", *_STORED_COLUMNS
        )
        self.table.append(projected_df, batch_id, ["channel"], notes, size)

    def logs(self, batch_ids: Sequence[int]) -> Logs:
        return _split_by_channel(self.table.read_batches(batch_ids))

    def matrix_of_changed_users(
        self, batch_ids: Sequence[int], layout: FeatureLayout
    ) -> DataFrame:
        """Recompute features over the full history of each user present in the given batches.

        The leading columns are ``uid``, ``rows_seen``, ``usage_rows`` and ``last_load_day``.
        """
        changed_users = KeyFilter(self.table.read_batches(batch_ids), "uid")
        rows = self.table.read_buckets(changed_users)
        (stored_user_count,) = rows.agg(approx_count_distinct("uid")).first()
        should_prefilter = changed_users.size < WHOLE_BUCKET_SHARE * stored_user_count
        rows = materialize(changed_users.narrow(rows)) if should_prefilter else rows
        heavy_keys = HeavyKeys.find(rows, ["uid"])
        users = rows.groupBy("uid").agg(
            F.count("*").alias("rows_seen"),
            count_if(F.col("channel") == "wa").alias("usage_rows"),
            F.max("load_day").alias("last_load_day"),
        )
        users = (
            users if should_prefilter else changed_users.narrow(users, NO_HEAVY_USERS)
        )
        return build_feature_matrix(users, _split_by_channel(rows), layout, heavy_keys)


class FeatureTable:
    """A persisted per-user feature table, updated incrementally from log deliveries.

    A delivery is one ``load_day`` of one log table and must be submitted in full. Resubmitting it
    with identical rows is a no-op; resubmitting it with different rows raises an error.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.history = LogHistory(spark, files.join(path, "history"))
        self.table = UpsertTable(spark, files.join(path, "features"), ["uid"])

    def refresh(self, logs: Logs) -> list[str]:
        """Ingest new deliveries, upsert the affected features and return the new delivery names.

        Log rows are committed before features. If a run fails between the two commits, the previous
        table version stays readable and the next run processes the pending batches.
        """
        if any("load_day" not in log.columns for log in logs.values()):
            raise InvalidInput(
                "the logs have no load_day; load text files into a warehouse first"
            )
        new_deliveries = self._store_new_deliveries(logs)
        pending_batches = self.history.table.batches(after=self.table.last_batch())
        if pending_batches:
            layout = self.layout().union(
                FeatureLayout.discover(self.history.logs(pending_batches))
            )
            updates = self.history.matrix_of_changed_users(pending_batches, layout)
            self.table.upsert(
                updates.drop("rows_seen", "usage_rows"),
                pending_batches[-1],
                notes=layout.categories,
            )
        return new_deliveries

    def read(self) -> DataFrame:
        """Return ``uid``, ``last_load_day`` and the features in :meth:`layout`.

        Existing rows are not rewritten when a category is added, so their zeros are filled on read.
        """
        rows = self.table.read()
        categories = self.layout().categories
        for pivot in PIVOTS.values():
            rows = pivot.fill_gaps(rows, categories)
        return rows

    def layout(self) -> FeatureLayout:
        last_batch = self.table.last_batch()
        return (
            FeatureLayout()
            if last_batch is None
            else FeatureLayout(self.table.notes(last_batch))
        )

    def applied_deliveries(self) -> dict[str, str]:
        """Return the checksums of all ingested deliveries, keyed by delivery name."""
        last_batch = self.history.table.last_batch()
        return {} if last_batch is None else self.history.table.notes(last_batch)

    def _store_new_deliveries(self, logs: Logs) -> list[str]:
        rows = union_tagged("channel", logs)
        applied = self.applied_deliveries()
        delivery_name = concat_ws("_", "channel", "side", "load_day")
        # xxhash64 skips nulls, so hash a null indicator after each value.
        row_hash = xxhash64(
            *(col for name in _STORED_COLUMNS for col in (name, isnull(name)))
        )
        checksum = F.sum(row_hash.cast("decimal(28,0)")).cast("string")
        stats = (
            with_time_columns(rows)
            .groupBy(delivery_name)
            .agg(checksum, F.count("*"))
            .collect()
        )
        incoming = {name: digest for name, digest, _ in stats}
        conflicts = sorted(
            name
            for name, digest in incoming.items()
            if applied.get(name, digest) != digest
        )
        if conflicts:
            raise InvalidInput(
                f"the deliveries {conflicts} were already stored with other rows"
            )

        new_deliveries = sorted(incoming.keys() - applied)
        last_batch = self.history.table.last_batch()
        if new_deliveries or last_batch is None:
            # The separate load_day predicate can be pushed down to the scan.
            load_days = {int(name.rpartition("_")[2]) for name in new_deliveries}
            new_rows = rows.where(
                F.col("load_day").isin(*load_days) & delivery_name.isin(new_deliveries)
            )
            size = sum(count for name, _, count in stats if name not in applied)
            self.history.append(
                new_rows,
                0 if last_batch is None else last_batch + 1,
                applied | incoming,
                size,
            )
        return new_deliveries


def _split_by_channel(rows: DataFrame) -> Logs:
    return {
        channel: rows.where(F.col("channel") == channel).select(*spec.columns)
        for channel, spec in SPECS.items()
    }
