"""Upserts on plain Parquet for jobs that maintain a table incrementally."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_set, isnull, lag, lead, lit

from estate_audit.operators.relational import (
    conform_to_schema,
    create_empty_df,
    skew_aware_join,
)
from estate_audit.schemas import Columns, to_ddl
from estate_audit.storage import files


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer table with one row per key, updated in batches with increasing IDs.

    Rows are partitioned by key hash or by ``locality``, an integer expression over the key that
    co-locates the rows of a typical batch. The partition count is fixed to the session's shuffle
    partition count at the first batch; to change it, merge the rows into a new table. Keys are
    compared null-safely.

    Each batch reads and rewrites only the affected partitions, then commits a manifest with the
    location of every partition. Reads are therefore plain scans, an interrupted write leaves the
    previous version intact, and already committed batches are skipped. After each batch, all but
    the latest ``keep_versions`` versions are expired; None retains the full history.
    """

    spark: SparkSession
    path: str
    key: Sequence[str]
    columns: Columns
    locality: str | None = None
    keep_versions: int | None = 16
    _own: files.PartitionDirTracker = field(
        default_factory=files.PartitionDirTracker, compare=False, repr=False
    )

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return sorted(map(int, files.children(self.spark, f"{self.path}/manifests")))

    def read(self, as_of_batch: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the snapshot as of the given batch."""
        return self._rows(self._manifest(as_of_batch)["folders"].values())

    def read_groups(
        self, groups_df: DataFrame, as_of_batch: int | None = None
    ) -> DataFrame:
        """Read the rows matching ``groups_df``, which holds the partitioning key columns."""
        manifest = self._manifest(as_of_batch)
        existing_df = self._rows(self._touched(manifest, groups_df).values())
        return skew_aware_join(
            existing_df, groups_df, groups_df.columns, "left_semi", match_nulls=True
        )

    def changes(self, batch_id: int | None = None) -> DataFrame:
        """Return the change feed for one or all batches, with ``_batch`` and ``_change`` columns.

        ``_change`` is 'insert', 'update', 'delete' or, for merges with ``log_unchanged``, 'none'.
        """
        batch_ids = self.batches() if batch_id is None else [batch_id]
        written_dirs = [
            folder for n in batch_ids for folder in self._committed(n)["written"]
        ]
        return self._scan(written_dirs).filter("_change IS NOT NULL")

    def merge(
        self,
        batch_id: int,
        rows: DataFrame,
        update_when: str = "true",
        update: Mapping[str, str] | None = None,
        delete_when: str = "false",
        log_unchanged: bool = False,
    ) -> None:
        """Insert unmatched rows and update or delete matched rows, like SQL MERGE.

        Conditions and ``update`` expressions are SQL over the existing row ``old`` and the incoming
        row ``new``. Columns not listed in ``update`` take the incoming value.
        """
        if not (manifest := self._manifest_before(batch_id)):
            return
        change_expr = f"""CASE WHEN new IS NULL THEN NULL WHEN old IS NULL THEN 'insert'
            WHEN {delete_when} THEN 'delete' WHEN {update_when} THEN 'update'
            WHEN {log_unchanged} THEN 'none' END"""
        update_exprs = {name: f"new.{name}" for name in self.columns} | dict(
            update or {}
        )
        output_exprs = [
            f"""CASE WHEN _change = 'insert' THEN new.{name} WHEN _change = 'update' THEN {expr}
            ELSE old.{name} END AS {name}"""
            for name, expr in update_exprs.items()
            if name not in self.key
        ]
        # Cache only if there are existing partitions to prune; otherwise the input is read once.
        cache_context = _cached if manifest["folders"] else nullcontext
        with cache_context(conform_to_schema(rows, self.columns)) as incoming_df:
            affected_dirs = self._touched(manifest, incoming_df)
            paired_df = self._pair(
                incoming_df,
                self._rows(affected_dirs.values()) if affected_dirs else None,
            )
            merged_df = paired_df.withColumn("_change", F.expr(change_expr)).selectExpr(
                *self.key, *output_exprs, "_change"
            )
            self._commit(batch_id, merged_df, manifest, affected_dirs)

    def replace(self, batch_id: int, rows: DataFrame, groups_df: DataFrame) -> None:
        """Overwrite the given groups with ``rows``, leaving other groups unchanged.

        ``groups_df`` must hold distinct values of the partitioning key columns and cover all of
        ``rows``. A group with no incoming rows is emptied.
        """
        if not (manifest := self._manifest_before(batch_id)):
            return
        affected_dirs = self._touched(manifest, groups_df)
        flagged_df = groups_df.withColumn("_replaced", lit(True))
        existing_df = skew_aware_join(
            self._rows(affected_dirs.values()),
            flagged_df,
            groups_df.columns,
            match_nulls=True,
        )
        change_expr = """CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL AND _replaced THEN 'delete'
            WHEN new IS NOT NULL AND NOT new <=> old THEN 'update' END AS _change"""
        paired_df = self._pair(
            conform_to_schema(rows, self.columns),
            existing_df if affected_dirs else None,
        )
        replaced_df = paired_df.selectExpr(
            "coalesce(new, old) AS row", change_expr
        ).select("row.*", "_change")
        self._commit(batch_id, replaced_df, manifest, affected_dirs)

    def retire(self, keep_versions: int) -> None:
        """Delete data this instance wrote that the latest ``keep_versions`` versions don't use."""
        self._own.remove_all_but(self._needed(keep_versions))

    def _needed(self, keep_versions: int) -> set[str]:
        if keep_versions < 1:
            raise ValueError("the current version must be kept")
        snapshots = (
            self._committed(batch_id)["folders"]
            for batch_id in self.batches()[-keep_versions:]
        )
        return {
            f"{self.path}/data/{folder}"
            for folders in snapshots
            for folder in folders.values()
        }

    def _pair(self, incoming_df: DataFrame, existing_df: DataFrame | None) -> DataFrame:
        """Pair incoming (``new``) and existing (``old``) rows by key in a single shuffle."""
        row_struct = f"struct({', '.join(self.columns)})"
        if existing_df is None:
            return incoming_df.selectExpr(
                *self.key,
                f"{row_struct} AS new",
                "if(false, new, NULL) AS old",
                "false AS _replaced",
            )
        flag_cols = [name for name in existing_df.columns if name not in self.columns]
        versions_df = existing_df.selectExpr(
            *self.key, *flag_cols, f"{row_struct} AS old"
        ).unionByName(
            incoming_df.selectExpr(*self.key, f"{row_struct} AS new"),
            allowMissingColumns=True,
        )
        key_window = Window.partitionBy(*self.key).orderBy(isnull("old"))
        window_cols = {
            "old": coalesce("old", lag("old").over(key_window)),
            "_is_last": isnull(lead(lit(True)).over(key_window)),
        }
        return versions_df.withColumns(window_cols).filter("_is_last")

    def _partition(self, manifest: dict[str, Any]) -> Column:
        partition_expr = self.locality or f"hash({', '.join(self.key)})"
        return F.expr(
            f"string(pmod(coalesce({partition_expr}, 0), {manifest['partitions']}))"
        )

    def _touched(self, manifest: dict[str, Any], rows: DataFrame) -> dict[str, str]:
        """Return the directories of the existing partitions that ``rows`` map to."""
        if not (partition_dirs := manifest["folders"]):
            return {}
        [partitions] = rows.agg(collect_set(self._partition(manifest))).first()
        return {
            part: partition_dirs[part] for part in partitions if part in partition_dirs
        }

    def _commit(
        self,
        batch_id: int,
        rows: DataFrame,
        manifest: dict[str, Any],
        affected_dirs: Mapping[str, str],
    ) -> None:
        batch_dir = f"{batch_id}-{uuid.uuid4().hex}"
        batch_df = conform_to_schema(
            rows.withColumn("_batch", lit(batch_id)), self._stored_columns
        )
        partitioned_df = batch_df.withColumn("part", self._partition(manifest))
        if self.locality:
            partitioned_df = partitioned_df.hint("rebalance", "part")
        else:
            # Table partitions match a shuffle by key, which _pair has usually done already.
            partitioned_df = partitioned_df.repartition(
                manifest["partitions"], *self.key
            )
        partitions = self._own.write_partitioned(
            partitioned_df, f"{self.path}/data/{batch_dir}", "part"
        )
        written_dirs = {part: f"{batch_dir}/part={part}" for part in partitions}
        unchanged_dirs = {
            part: folder
            for part, folder in manifest["folders"].items()
            if part not in affected_dirs
        }
        new_manifest = manifest | {
            "folders": unchanged_dirs | written_dirs,
            "written": list(written_dirs.values()),
        }
        with files.atomic_output(
            self.spark, f"{self.path}/manifests/{batch_id}"
        ) as staging_path:
            files.write_json(self.spark, staging_path, new_manifest)
        if self.keep_versions and len(self.batches()) > self.keep_versions:
            self.retire(self.keep_versions)

    def _manifest_before(self, batch_id: int) -> dict[str, Any] | None:
        """Return the base manifest for a new batch, or None if the batch is already committed."""
        committed_ids = self.batches()
        if batch_id in committed_ids:
            return None
        if committed_ids and batch_id < committed_ids[-1]:
            raise ValueError(
                f"batch {batch_id} comes too late: {self.path} is at {committed_ids[-1]}"
            )
        return self._latest(committed_ids)

    def _manifest(self, as_of_batch: int | None) -> dict[str, Any]:
        return self._latest(
            [n for n in self.batches() if as_of_batch is None or n <= as_of_batch]
        )

    def _latest(self, committed_ids: Sequence[int]) -> dict[str, Any]:
        if committed_ids:
            return self._committed(committed_ids[-1])
        num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return {"partitions": num_partitions, "folders": {}}

    def _committed(self, batch_id: int) -> dict[str, Any]:
        return files.read_json(self.spark, f"{self.path}/manifests/{batch_id}")

    def _rows(self, folders: Iterable[str]) -> DataFrame:
        return (
            self._scan(folders)
            .filter("NOT _change <=> 'delete'")
            .drop("_batch", "_change")
        )

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        if not (paths := [f"{self.path}/data/{folder}" for folder in folders]):
            return create_empty_df(self.spark, self._stored_columns)
        return self.spark.read.schema(to_ddl(self._stored_columns)).parquet(*paths)

    @property
    def _stored_columns(self) -> Columns:
        return {**self.columns, "_batch": "bigint", "_change": "string"}


@contextmanager
def _cached(rows: DataFrame) -> Iterator[DataFrame]:
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
