"""Versioned catalog tables whose update cost scales with the size of the change, not the size of the table.

Plain Parquet can only overwrite whole partitions, so a versioned table is a merge-on-read view over a log table,
`<table>_log`. Each *revision* writes its new rows to the log, plus a tombstone for each key whose earlier rows it
deletes; the view filters those rows out. The log is bucketed by key, so neither the view nor a lookup shuffles it.

The first revision has its own partition. Later revisions use tiered compaction: eight partitions are merged into one,
eight of those into one at the next level, and so on. Freed partitions are reused by later revisions. The revision
count, a table property of the log, determines which partitions are active. It is incremented last, so a job that fails
midway commits nothing.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from siftgate.functions.sql import is_in, aliased, quoted
from siftgate.sources.warehouse import BucketSpec, CatalogWarehouse

log = logging.getLogger(__name__)

KEY_COLUMN = "_key"
FAN_IN = 8

_METADATA_SCHEMA = (
    StructType()
    .add(KEY_COLUMN, "string")
    .add("_retires", "boolean")
    .add("_revision", "long")
    .add("_partition", "integer")
)


def null_safe_key(text: str) -> str:
    """Return a SQL key expression for `text` that treats null as a regular, distinct value."""
    return f"coalesce('=' || {text}, '')"


@dataclass(frozen=True)
class TableLayout:
    """Key and sort order of a versioned table. A table without a `key` is append-only.

    Keys are unique among current rows, except for rows matching the `settled` predicate. Those are never looked up and
    are spread across all buckets to avoid skew from hot keys. Rows are sorted by `settled`, if it is a column, and then
    by `sort_by`, so that filters on either can skip row groups.
    """

    key: str | None = None
    settled: str = "false"
    sort_by: str | None = None


class VersionedTable:
    """Reads a table as of before `change` and commits that change as a revision. Supports one writer at a time.

    If the latest revision has the same change name, this is a retry: it reads the previous snapshot and replaces that
    revision. A partially applied multi-table change can therefore be completed by rerunning it.
    An unnamed change is never treated as a retry.

    The table is created if it does not exist, and missing columns are added from the schema `like`. A plain table is
    migrated: its data is copied once, with columns cast to their types in `like`, and the original is renamed. Without
    a key nothing is copied, and the renamed table serves as the first revision.
    """

    def __init__(
        self,
        warehouse: CatalogWarehouse,
        table: str,
        layout: TableLayout,
        like: StructType,
        change: str = "",
    ):
        self._warehouse = warehouse
        self._table = table
        self._log = f"{table}_log"
        self._layout = layout
        if warehouse.exists(table) and not warehouse.is_view(table):
            self._convert(like)
        self.notes = (
            warehouse.properties(self._log) if warehouse.exists(self._log) else {}
        )
        if "revisions" not in self.notes:
            self.start_anew(like)
        warehouse.add_columns(self._log, like)
        self._change = change
        self.is_repeat = bool(change) and self.notes.get("change") == change
        self._revisions = int(self.notes["revisions"]) - self.is_repeat

    @property
    def version(self) -> str:
        """Unique identifier of this table snapshot."""
        return f"{self.notes['generation']}/{self._revisions}"

    @property
    def columns(self) -> list[str]:
        return [
            column
            for column in self._stored().columns
            if column not in _METADATA_SCHEMA.names
        ]

    def read(self) -> DataFrame:
        """Return the snapshot before the change, including the `KEY_COLUMN` used to delete rows."""
        self._warehouse.read(self._log)
        return self._warehouse.spark.sql(
            self._current_rows([*self.columns, KEY_COLUMN], self._revisions)
        )

    def look_up(self, keys: DataFrame) -> DataFrame:
        """Return each key in `keys` that was ever inserted or deleted, with its current `row` or null."""
        lookup_keys = (
            keys.select(KEY_COLUMN)
            .repartition(int(self.notes["buckets"]), KEY_COLUMN)
            .hint("shuffle_hash")
        )
        row_expr = f"if(_retires, NULL, struct(* EXCEPT ({', '.join(_METADATA_SCHEMA.names)})))"
        return (
            self._warehouse.read(self._log)
            .filter(is_in("_partition", _get_revision_partitions(self._revisions)))
            .join(lookup_keys, KEY_COLUMN, "left_semi")
            .groupBy(KEY_COLUMN)
            .agg(*aliased(row=f"max_by({row_expr}, struct(_revision, NOT _retires))"))
        )

    def revise(
        self, rows: DataFrame, retire: DataFrame | None = None, **metadata: object
    ) -> None:
        """Commit a revision that deletes the keys in `retire` and inserts `rows`, adding any new columns.

        To make the key of `settled` rows visible to lookups, include it in `retire` when the first such row is added.
        `metadata` is stored in the table properties and committed atomically with the revision.
        """
        before = _get_revision_partitions(self._revisions)
        after = _get_revision_partitions(self._revisions + 1)
        for target in set(after[:-1]) - set(before) if not self.is_repeat else ():
            self._write(
                self._warehouse.read(self._log).filter(
                    is_in("_partition", set(before) - set(after))
                ),
                target,
            )
        self._warehouse.add_columns(self._log, rows.schema)
        self._write(self._entries(self._keyed(rows), retire), after[-1])
        self._warehouse.set_properties(
            self._log, revisions=self._revisions + 1, change=self._change, **metadata
        )
        self._publish(self._revisions + 1)

    def start_anew(self, like: StructType) -> None:
        """Recreate the log with the schema `like`, discarding all rows and metadata."""
        spark = self._warehouse.spark
        num_buckets = self._warehouse.buckets or spark.sparkContext.defaultParallelism
        settled_column = (
            self._layout.settled if self._layout.settled in like.names else None
        )
        sort_columns = [
            "_retires",
            *filter(None, [settled_column, self._layout.sort_by]),
        ]
        bucket_spec = (
            BucketSpec(num_buckets, KEY_COLUMN, sort_columns)
            if self._layout.key
            else None
        )
        self._warehouse.define(
            self._log,
            StructType([*like, *_METADATA_SCHEMA]),
            ["_partition"],
            bucket_spec,
        )
        self.notes = {
            "revisions": "0",
            "buckets": str(num_buckets),
            "generation": uuid.uuid4().hex,
        }
        self._warehouse.set_properties(self._log, **self.notes)
        self._revisions, self.is_repeat = 0, False

    def overwrite(self, rows: DataFrame, **metadata: object) -> None:
        """Replace all rows and metadata. Rows from `read` on a table with the same key are not shuffled."""
        if (
            self._revisions
            or self._stored().drop(*_METADATA_SCHEMA.names).dtypes
            != rows.drop(KEY_COLUMN).dtypes
        ):
            self.start_anew(rows.drop(KEY_COLUMN).schema)
        self._fill(rows, **metadata)
        self._publish(1)

    def _fill(self, rows: DataFrame, **metadata: object) -> None:
        """Write `rows` as the first revision of an empty log."""
        entries = self._entries(
            rows if KEY_COLUMN in rows.columns else self._in_buckets(self._keyed(rows)),
            None,
        )
        self._warehouse.replace_partitions(
            self._log, entries.withColumn("_partition", lit(0)), ["_partition"]
        )
        if self._layout.key and self._layout.settled != "false":
            self._mark_settled_keys()
        self._warehouse.set_properties(self._log, revisions=1, **metadata)
        self._revisions = 1

    def _mark_settled_keys(self) -> None:
        """Write tombstones for the first revision's `settled` rows so that lookups find their keys.

        The rows are read back from the log to avoid recomputing them.
        """
        settled_df = (
            self._warehouse.read(self._log)
            .filter("_partition = 0 AND NOT _retires")
            .filter(self._layout.settled)
        )
        keys = self._in_buckets(
            settled_df.select(*aliased(_key=self._layout.key)).distinct()
        )
        self._warehouse.insert(
            self._log,
            keys.select(
                KEY_COLUMN, *aliased(_retires="true", _revision="0L", _partition="0")
            ),
        )

    def _convert(self, like: StructType) -> None:
        source_df = self._warehouse.read(self._table)
        target_types = {
            field.name: field.dataType
            for field in like.toNullable()
            if field.name in source_df.columns
        }
        rows = source_df.withColumns(
            {
                name: col(quoted(name)).cast(dtype)
                for name, dtype in target_types.items()
            }
        )
        self.start_anew(rows.schema)
        legacy_table = f"{self._table}_{'before' if self._layout.key else 'base'}_{self.notes['generation'][:8]}"
        if self._layout.key:
            self._fill(rows)
        else:
            self.notes["base"] = legacy_table
            self._warehouse.set_properties(self._log, revisions=1, base=legacy_table)
        qualified_name = self._warehouse.name(legacy_table)
        self._warehouse.spark.sql(
            f"ALTER TABLE {self._warehouse.name(self._table)} RENAME TO {qualified_name}"
        )
        self._publish(1)
        retention_note = "may be dropped" if self._layout.key else "it still reads"
        log.info(
            "%s is now revisable. Its former files are %s, which %s.",
            self._table,
            qualified_name,
            retention_note,
        )

    def _keyed(self, rows: DataFrame) -> DataFrame:
        row_json = "to_json(struct(*), map('timestampFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSSXXX'))"
        synthetic_key = f"'#' || spark_partition_id() || '#' || sha2({row_json}, 256)"
        key_expr = (
            f"if({self._layout.settled}, {synthetic_key}, {self._layout.key})"
            if self._layout.key
            else "string(NULL)"
        )
        return rows.select("*", *aliased(_key=key_expr))

    def _entries(self, keyed_df: DataFrame, retire: DataFrame | None) -> DataFrame:
        entries = keyed_df.select("*", *aliased(_retires="false"))
        if retire is not None:
            entries = entries.unionByName(
                retire.selectExpr(KEY_COLUMN, "true AS _retires"),
                allowMissingColumns=True,
            )
        return entries.select("*", *aliased(_revision=f"bigint({self._revisions})"))

    def _in_buckets(self, entries: DataFrame) -> DataFrame:
        return (
            entries.repartition(int(self.notes["buckets"]), KEY_COLUMN)
            if self._layout.key
            else entries
        )

    def _stored(self) -> DataFrame:
        return self._warehouse.spark.table(self._warehouse.name(self._log))

    def _write(self, entries: DataFrame, partition: int) -> None:
        missing_columns = {
            field.name: lit(None)
            for field in self._stored().schema
            if field.name not in entries.columns
        }
        entries = self._in_buckets(
            entries.withColumns(missing_columns | {"_partition": lit(partition)})
        )
        self._warehouse.replace_partitions(
            self._log, entries, ["_partition"], also=[Row(_partition=str(partition))]
        )

    def _publish(self, revisions: int) -> None:
        query = self._current_rows(self.columns, revisions)
        self._warehouse.spark.sql(
            f"CREATE OR REPLACE VIEW {self._warehouse.name(self._table)} AS {query}"
        )

    def _current_rows(self, columns: Sequence[str], revisions: int) -> str:
        partitions = _get_revision_partitions(revisions)
        log_table = self._warehouse.name(self._log)
        select_list = ", ".join(f"added.{quoted(column)}" for column in columns)
        inserts = f"(SELECT * FROM {log_table} WHERE {is_in('_partition', partitions)} AND NOT _retires) AS added"
        if "base" in self.notes:
            return f"SELECT {select_list} FROM {inserts} UNION ALL {self._base_rows(columns)}"
        if not self._layout.key or revisions < 2:
            return f"SELECT {select_list} FROM {inserts}"
        tombstones = f"(SELECT * FROM {log_table} WHERE {is_in('_partition', partitions[1:])} AND _retires) AS retired"
        return f"""SELECT /*+ SHUFFLE_HASH(retired) */ {select_list} FROM {inserts} ANTI JOIN {tombstones}
                   ON added._key = retired._key AND added._revision < retired._revision"""

    def _base_rows(self, columns: Sequence[str]) -> str:
        """Build a query over the base table that serves as the first revision, cast to the log's column types."""
        base_table = self._warehouse.name(self.notes["base"])
        log_types = dict(self._stored().dtypes)
        base_types = dict(self._warehouse.spark.table(base_table).dtypes)
        exprs = {name: quoted(name) for name in base_types}
        exprs |= {
            name: f"cast({exprs[name]} AS {log_types[name]})"
            for name in base_types
            if base_types[name] != log_types[name]
        }
        return f"SELECT {', '.join(exprs.get(name, 'NULL') + f' AS {quoted(name)}' for name in columns)} FROM {base_table}"


@dataclass(frozen=True)
class ChangeReader:
    """Incremental reader for jobs that only need the rows written by `change`.

    If `change` is the table's latest, only its revision is read, since none of those rows can have been deleted yet.
    Otherwise the full table is read, so callers must still filter the result.
    """

    warehouse: CatalogWarehouse
    change: str

    def read(self, table: str) -> DataFrame:
        rows = self.warehouse.read(table)
        metadata = get_table_metadata(self.warehouse, table)
        if metadata.get("change") != self.change:
            return rows
        latest_partition = _get_revision_partitions(int(metadata["revisions"]))[-1]
        inserted_df = self.warehouse.read(f"{table}_log").filter(
            f"_partition = {latest_partition} AND NOT _retires"
        )
        return inserted_df.select(*map(quoted, rows.columns))


def get_table_metadata(warehouse: CatalogWarehouse, table: str) -> dict[str, str]:
    """Return a versioned table's metadata, including its latest `change`. Empty for a plain or missing table."""
    log_table = f"{table}_log"
    return (
        warehouse.properties(log_table)
        if warehouse.is_view(table) and warehouse.exists(log_table)
        else {}
    )


def _get_revision_partitions(revisions: int) -> list[int]:
    """Return the active log partitions for the given revision count, oldest first.

    The latest revision is never compacted, so it can be retried. Each compaction level alternates between two sets of
    partitions, so an active partition is never overwritten.
    """

    def get_partition_id(level: int, index: int) -> int:
        return 1 + 2 * FAN_IN * level + index % (2 * FAN_IN)

    if revisions < 2:
        return [0] * revisions
    num_intermediate, compacted = revisions - 2, []
    for level in count():
        if not (num_groups := num_intermediate // FAN_IN**level):
            return [0, *compacted, get_partition_id(0, num_intermediate)]
        compacted[:0] = [
            get_partition_id(level, index)
            for index in range(num_groups - num_groups % FAN_IN, num_groups)
        ]
