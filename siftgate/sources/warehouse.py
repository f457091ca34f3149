"""Table storage backed by a folder tree or by a namespace in the session's catalog.

All writes go through Spark's commit protocol, so executor loss never leaves partial output.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql.types import StructField, StructType

from siftgate.functions.sql import any_of, literal, aliased, quoted, struct_of
from siftgate.sources.scratch import (
    borrowed_folder,
    resolve_hadoop_path,
    materialize,
    create_scratch_folder,
)
from siftgate.tables import LAYER_FOLDERS


class Warehouse(Protocol):
    """Storage interface used by the batch stages."""

    spark: SparkSession

    def exists(self, table: str) -> bool:
        """Return whether the table exists."""

    def list_tables(self) -> list[str]:
        """Return the table names in alphabetical order."""

    def read(self, table: str) -> DataFrame:
        """Return the table's current rows."""

    def overwrite(self, table: str, df: DataFrame) -> None:
        """Create or replace the table, including its schema."""


@dataclass(frozen=True)
class FolderWarehouse:
    """Stores each table in its own folder under `root`, such as `silver/orders`."""

    spark: SparkSession
    root: str
    file_format: str = "parquet"

    def path(self, table: str) -> str:
        return f"{self.root}/{LAYER_FOLDERS.get(table, table)}"

    def exists(self, table: str) -> bool:
        file_system, path = resolve_hadoop_path(self.spark, self.path(table))
        return file_system.exists(path)

    def list_tables(self) -> list[str]:
        file_system, root = resolve_hadoop_path(self.spark, self.root)
        folders = {
            entry.getPath().getName()
            for entry in file_system.listStatus(root)
            if entry.isDirectory()
        }
        layers = {folder.partition("/")[0] for folder in LAYER_FOLDERS.values()}
        return sorted({*filter(self.exists, LAYER_FOLDERS), *(folders - layers)})

    def read(self, table: str) -> DataFrame:
        return self.spark.read.load(self.path(table), self.file_format)

    def overwrite(self, table: str, df: DataFrame) -> None:
        df.write.save(
            self.path(table), self.file_format, "overwrite", overwriteSchema=True
        )


@dataclass(frozen=True)
class BucketSpec:
    buckets: int
    column: str
    sort_by: Sequence[str]


@dataclass(frozen=True)
class CatalogWarehouse:
    """Stores tables in `namespace`, which may be catalog-qualified. Also supports partial updates.

    `buckets` is the bucket count for new versioned tables (default: one per core) and caps their lookup parallelism.
    """

    spark: SparkSession
    namespace: str
    file_format: str = "parquet"
    buckets: int | None = None

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> CatalogWarehouse:
        """Create a warehouse in a new, empty namespace whose data is deleted when the application exits."""
        folder = create_scratch_folder(spark)
        warehouse = cls(spark, folder.rpartition("/")[2])
        warehouse.create_namespace(folder)
        return warehouse

    def name(self, *table: str) -> str:
        """Return the quoted, qualified name of a table, or of the namespace if no table is given."""
        return ".".join(map(quoted, [*self.namespace.split("."), *table]))

    def create_namespace(self, location: str | None = None) -> None:
        location_clause = f"LOCATION {literal(location)}" if location else ""
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self.name()} {location_clause}"
        )

    def create_table(
        self, table: str, schema: StructType, partition_by: Sequence[str] = ()
    ) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists(table):
            self.define(table, schema, partition_by)

    def define(
        self,
        table: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        bucket_spec: BucketSpec | None = None,
    ) -> None:
        """Create an empty table, replacing any existing table of that name."""
        if self.exists(table):
            writer = self.spark.createDataFrame([], schema.toNullable()).write
            if bucket_spec:
                writer = writer.bucketBy(
                    bucket_spec.buckets, bucket_spec.column
                ).sortBy(*bucket_spec.sort_by)
            writer.saveAsTable(
                self.name(table),
                self.file_format,
                "overwrite",
                list(partition_by) or None,
            )
            return
        layout = f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        if bucket_spec:
            sort_columns = ", ".join(bucket_spec.sort_by)
            layout += f" CLUSTERED BY ({bucket_spec.column}) SORTED BY ({sort_columns}) INTO {bucket_spec.buckets} BUCKETS"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({_to_column_ddl(schema)}) USING {self.file_format} {layout}"
        )

    def add_columns(self, table: str, schema: StructType) -> None:
        """Add any columns of `schema` that are missing from the table."""
        existing_columns = self.spark.table(self.name(table)).columns
        if missing_fields := [
            field for field in schema if field.name not in existing_columns
        ]:
            self.spark.sql(
                f"ALTER TABLE {self.name(table)} ADD COLUMNS ({_to_column_ddl(missing_fields)})"
            )

    def properties(self, table: str) -> dict[str, str]:
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name(table)}").collect())

    def set_properties(self, table: str, **properties: object) -> None:
        assignments = ", ".join(
            f"{literal(name)} = {literal(str(value))}"
            for name, value in properties.items()
        )
        self.spark.sql(
            f"ALTER TABLE {self.name(table)} SET TBLPROPERTIES ({assignments})"
        )

    def link(self, table: str, parquet_path: str) -> None:
        """Register existing Parquet files as `table`. It is a view, so jobs cannot overwrite or drop the files."""
        self.spark.sql(
            f"CREATE VIEW {self.name(table)} AS SELECT * FROM parquet.{quoted(parquet_path)}"
        )

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(table))

    def is_view(self, table: str) -> bool:
        return (
            self.exists(table)
            and self.spark.catalog.getTable(self.name(table)).tableType == "VIEW"
        )

    def list_tables(self) -> list[str]:
        listing = self.spark.sql(f"SHOW TABLES IN {self.name()}").collect()
        return sorted(entry.tableName for entry in listing if not entry.isTemporary)

    def partition_columns(self, table: str) -> list[str]:
        col_names = [
            row.col_name
            for row in self.spark.sql(f"DESCRIBE TABLE {self.name(table)}").collect()
        ]
        header = "# Partition Information"
        return col_names[col_names.index(header) + 2 :] if header in col_names else []

    def read(self, table: str) -> DataFrame:
        # Refresh the cached file listing: another job, or a stream's own session, may have written to the table.
        self.spark.catalog.refreshTable(self.name(table))
        return self.spark.table(self.name(table))

    def overwrite(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Replace all rows. The table is recreated, losing its grants, only if its schema or partitioning changes.

        The table is always created before data is written, since orphan files from a killed write would otherwise
        block its creation. A versioned table reverts to a plain table.
        """
        if self.is_view(table):
            self.spark.sql(f"DROP VIEW {self.name(table)}")
        partition_by = list(partition_by)
        expected_dtypes = sorted(
            df.dtypes, key=lambda column: column[0] in partition_by
        )
        if not self.exists(table):
            self.create_table(table, df.schema, partition_by)
        elif (
            self.read(table).dtypes != expected_dtypes
            or self.partition_columns(table) != partition_by
        ):
            # Spark rejects this if `df` reads from the table being overwritten.
            schema_writer = df.limit(0).write.option("overwriteSchema", True)
            schema_writer.saveAsTable(
                self.name(table), self.file_format, "overwrite", partition_by or None
            )
        self._insert_overwrite(table, df, "static")

    def append(self, table: str, df: DataFrame) -> None:
        df.write.saveAsTable(
            self.name(table),
            self.file_format,
            "append",
            self.partition_columns(table) or None,
        )

    def insert(self, table: str, df: DataFrame) -> None:
        """Insert rows into an existing, possibly bucketed table, filling missing columns with null."""
        columns = self.spark.table(self.name(table)).columns
        exprs = {
            column: quoted(column) if column in df.columns else "NULL"
            for column in columns
        }
        df.select(*aliased(**exprs)).write.insertInto(self.name(table))

    def replace_partitions(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str],
        also: Sequence[Row] = (),
    ) -> None:
        """Overwrite the partitions present in `df`, and truncate any partitions in `also` that receive no rows.

        The table is created if it does not exist. Old files are retained until the new ones are complete, so `df` may
        be derived from the table itself, and the call is idempotent.
        """
        self.create_table(table, df.schema, partition_by)
        observation = Observation()
        if also:
            df = df.observe(
                observation,
                *aliased(
                    partitions=f"collect_set({partition_struct_expr(*partition_by)})"
                ),
            )
        self._insert_overwrite(table, df, "dynamic")
        for empty_partition in set(also) - set(
            observation.get["partitions"] if also else ()
        ):
            partition_spec = ", ".join(
                f"{column} = {literal(value)}"
                for column, value in zip(partition_by, empty_partition)
            )
            self.spark.sql(
                f"ALTER TABLE {self.name(table)} ADD IF NOT EXISTS PARTITION ({partition_spec})"
            )
            self.spark.sql(
                f"TRUNCATE TABLE {self.name(table)} PARTITION ({partition_spec})"
            )

    def upsert(
        self,
        table: str,
        df: DataFrame,
        keys: Sequence[str],
        partition_by: Sequence[str],
    ) -> None:
        """Merge `df` into the table with compaction. The first call creates the table, partitioned by `partition_by`."""
        if self.exists(table):
            self.merge(table, df, keys, compact=True)
        else:
            self.replace_partitions(
                table, df.hint("rebalance", *partition_by), partition_by
            )

    def merge(
        self,
        table: str,
        df: DataFrame,
        keys: Sequence[str],
        delete: DataFrame | None = None,
        compact: bool = False,
    ) -> None:
        """Upsert `df` on `keys`, and delete existing rows whose key is in `delete`.

        For a partitioned table, only the affected partitions are rewritten. Keys must not be null.
        New columns in `df` are added to the table. `compact` adds a shuffle to write each affected partition as fewer
        files, which helps tables that receive many small merges.
        """
        self.add_columns(table, df.schema)
        target_df = self.read(table)
        partition_by = self.partition_columns(table)
        df = df.persist()
        try:
            changed_keys = (
                df.select(*keys)
                if delete is None
                else df.select(*keys).union(delete.select(*keys))
            )
            unchanged_df = target_df.join(changed_keys, list(keys), "left_anti").select(
                *target_df.columns
            )
            if not partition_by:
                with borrowed_folder(self.spark) as folder:
                    self.overwrite(
                        table,
                        materialize(
                            unchanged_df.unionByName(df, allowMissingColumns=True),
                            folder,
                        ),
                    )
                return
            matched_df = target_df.join(changed_keys, list(keys), "left_semi")
            affected_partitions = list_partitions(
                matched_df.select(*partition_by).union(df.select(*partition_by))
            )
            if affected_partitions:
                updates_df = df if compact else df.hint("rebalance", *partition_by)
                merged_df = unchanged_df.filter(
                    build_partition_filter(affected_partitions)
                ).unionByName(updates_df, allowMissingColumns=True)
                output_df = (
                    merged_df.hint("rebalance", *partition_by) if compact else merged_df
                )
                self.replace_partitions(
                    table, output_df, partition_by, affected_partitions
                )
        finally:
            df.unpersist()

    def _insert_overwrite(self, table: str, df: DataFrame, mode: str) -> None:
        # Only SQL supports a per-write overwrite mode. Use the DataFrame's session, since a micro-batch belongs to
        # the stream's own session.
        target = f"IDENTIFIER(:table) WITH (partitionOverwriteMode '{mode}')"
        statement = f"INSERT OVERWRITE {target} BY NAME SELECT * FROM {{rows}}"
        df.sparkSession.sql(statement, {"table": self.name(table)}, rows=df)


def partition_struct_expr(*columns: str) -> str:
    """Build a struct of partition values cast to strings, so Python can collect any value, even a date after 9999."""
    return struct_of(**{column: f"string({column})" for column in columns})


def list_partitions(keys: DataFrame) -> list[Row]:
    """Collect the distinct partitions from a DataFrame that contains only partition columns."""
    return (
        keys.distinct()
        .selectExpr(f"inline(array({partition_struct_expr(*keys.columns)}))")
        .collect()
    )


def build_partition_filter(partitions: Sequence[Row]) -> str:
    """Build a predicate that selects the given partitions and supports partition pruning."""
    predicates = (
        [f"{column} <=> {literal(value)}" for column, value in row.asDict().items()]
        for row in partitions
    )
    return any_of([" AND ".join(conditions) for conditions in predicates])


def _to_column_ddl(fields: Iterable[StructField]) -> str:
    return StructType(list(fields)).toNullable().toDDL()
