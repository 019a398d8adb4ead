"""Catalog tables, with one class per idempotent write strategy.

* `AppendTable` appends rows that are not already present.
* `ReplaceTable` is overwritten atomically: readers see the old or the new rows, never a mix.
* `PartitionedTable` overwrites individual partitions.
* `BatchTable` is partitioned by batch ID, so a replayed batch overwrites its own rows.
* `BatchStateTable` stores the state passed from one batch to the next.
* `RebuildableTable` appends batches and supports a full rebuild between them.
* `MergeTable` upserts by key, at a cost proportional to the batch size rather than the table size.

All of them can be re-registered from their directories alone, so the catalog need not persist between runs.
"""

import re
from collections.abc import Iterable, Mapping, Sequence
from hashlib import sha256
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trendloom.operators.joins import join_null_safe
from trendloom.sources.feeds import append_files
from trendloom.sources.files import Folder, ManagedDirectory
from trendloom.sources.warehouse import TableKindError, Warehouse, to_sql_literal

# Formats that manage their own partition metadata, so their partitions must not be registered in the catalog.
SELF_DESCRIBING_FORMATS = ("delta",)

BATCH_ID = "batch_id"

_TABLE_KIND_PROPERTY = "trendloom.kind"
_PUBLISHED = "_PUBLISHED"
_SOURCE = "_SOURCE_"
_PART_FILE_PATTERN = re.compile(r"/part-[0-9]+-[0-9a-f-]{36}[^/]*$")

# Batch ID reserved for the rows of a rebuild. It sorts before all streaming batch IDs.
_BASE_BATCH_ID = -1


def fingerprint(df: DataFrame, *settings: object) -> str:
    """Hash a DataFrame's input file list and the given settings to detect changes to a job's input.

    Spark part files have unique names. Other files are also identified by size and modification time.
    """
    files = [
        (
            path
            if _PART_FILE_PATTERN.search(path)
            else (path, Folder(df.sparkSession, unquote(path)).stamp())
        )
        for path in sorted(df.inputFiles())
    ]
    return sha256(repr((files, settings)).encode()).hexdigest()[:32]


def _schema_to_ddl(schema: StructType | str) -> str:
    return schema if isinstance(schema, str) else schema.toNullable().toDDL()


def _get_next_version_prefix(version_dirs: Sequence[str]) -> str:
    """Return the directory name prefix for the next version. `version_dirs` must be sorted."""
    latest_version = (
        int(version_dirs[-1].rpartition("/v")[2].partition("_")[0])
        if version_dirs
        else 0
    )
    return f"v{latest_version + 1:09d}"


class Table:
    """Base class for a warehouse directory registered in the catalog."""

    def __init__(self, warehouse: Warehouse, name: str):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.format = warehouse.table_format
        self.name = name
        self.qualified = warehouse.qualified(name)
        self.path = warehouse.table_path(name)
        self._require_own_kind()

    def read(self) -> DataFrame:
        """Read the current rows through the catalog."""
        return self.warehouse.read(self.name)

    def _create(
        self, schema: StructType | str, location: str, layout_clause: str = ""
    ) -> bool:
        """Create an external table at `location` unless the table exists. Return whether it was created."""
        if self.spark.catalog.tableExists(self.qualified):
            return False
        Folder(self.spark, location).create()
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified} ({_schema_to_ddl(schema)}) "
            f"USING {self.format} {layout_clause} LOCATION {to_sql_literal(location)} {self._kind_clause()}"
        )
        return True

    def _define_view(self, query: str) -> None:
        """Create or replace a view under the table's name in a single statement."""
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualified} {self._kind_clause()} AS {query}"
        )

    def _kind_clause(self) -> str:
        return f"TBLPROPERTIES ('{_TABLE_KIND_PROPERTY}' = '{type(self).__name__}')"

    def _require_own_kind(self) -> None:
        if self.spark.catalog.tableExists(self.qualified):
            (kind_row,) = self.spark.sql(
                f"SHOW TBLPROPERTIES {self.qualified} ('{_TABLE_KIND_PROPERTY}')"
            ).collect()
            if kind_row.value != type(self).__name__:
                raise TableKindError(
                    f"{self.qualified} exists, but not as {type(self).__name__}."
                )


class AppendTable(Table):
    """An append-only table, registered on construction if it is not in the catalog."""

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: StructType | str,
        path: str | None = None,
    ):
        super().__init__(warehouse, name)
        self.schema = schema
        self.path = path or self.path
        self._create(schema, self.path)

    def append(self, df: DataFrame) -> None:
        """Append rows to the table."""
        append_files(df, self.path, self.format)

    def append_missing(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Deduplicate by `keys` and append only rows with new keys. This also completes an interrupted append."""
        self.append(
            join_null_safe(
                df.dropDuplicates(list(keys)),
                self.read().select(*keys),
                keys,
                "left_anti",
            )
        )

    def read_stream(self) -> DataFrame:
        """Stream the table from the beginning."""
        reader = self.spark.readStream.format(self.format)
        return (
            reader
            if self.format in SELF_DESCRIBING_FORMATS
            else reader.schema(self.schema)
        ).load(self.path)


class ReplaceTable(Table):
    """A table that is overwritten by writing a new version directory and then updating the table location.

    The new rows can therefore be derived from the old ones, and an interrupted write leaves a complete version.
    Transactional formats already provide these guarantees and are overwritten in place.
    """

    def versions(self) -> list[str]:
        """Return the directories of the published versions, oldest first."""
        if self.format in SELF_DESCRIBING_FORMATS:
            return self.warehouse.folder.marked(self.name, "_delta_log")
        return self.warehouse.folder.marked(f"{self.name}/v*", _PUBLISHED)

    def source(self) -> str:
        """Return the `source` passed to `replace` for the current version, so jobs can skip unchanged input."""
        if not (versions := self.versions()):
            return ""
        if self.format in SELF_DESCRIBING_FORMATS:
            return (
                self.spark.sql(f"DESCRIBE HISTORY {to_sql_literal(self.path)} LIMIT 1")
                .first()
                .userMetadata
                or ""
            )
        return "".join(
            path.rpartition(_SOURCE)[2]
            for path in Folder(self.spark, versions[-1]).find(f"{_SOURCE}*")
        )

    def read(self) -> DataFrame:
        """Read the current rows, re-registering the table if it is missing from the catalog."""
        if not self.spark.catalog.tableExists(self.qualified) and (
            versions := self.versions()
        ):
            self._create(
                self.spark.read.format(self.format).load(versions[-1]).schema,
                versions[-1],
            )
        return super().read()

    def replace(self, df: DataFrame, source: str = "") -> DataFrame:
        """Overwrite the table with `df` and return the rows read back from it.

        `source` identifies the input data. The write is skipped if it matches the current version's source.
        """
        if source and source == self.source():
            return self.read()
        if self.format in SELF_DESCRIBING_FORMATS:
            writer = df.write.format(self.format).options(
                overwriteSchema=True, userMetadata=source
            )
            writer.mode("overwrite").save(self.path)
            return self.read()
        previous_dirs = self.versions()[-1:]
        version_dir = ManagedDirectory(
            self.spark, self.path, _get_next_version_prefix(previous_dirs)
        )
        try:
            df.write.format(self.format).save(version_dir.path)
        except Exception:
            version_dir.remove()
            raise
        if source:
            version_dir.touch(_SOURCE + source)
        version_dir.touch(_PUBLISHED)
        if not self._create(df.schema, version_dir.path):
            self._point_at(version_dir.path, df)
        self.warehouse.mark_superseded(previous_dirs)
        return super().read()

    def _point_at(self, location: str, df: DataFrame) -> None:
        if self.spark.table(self.qualified).dtypes == df.dtypes:
            self.spark.sql(
                f"ALTER TABLE {self.qualified} SET LOCATION {to_sql_literal(location)}"
            )
        else:
            # The table is external, so dropping it removes the catalog entry but keeps the data files.
            self.spark.sql(f"DROP TABLE {self.qualified}")
            self._create(df.schema, location)


class PartitionedTable(Table):
    """A table partitioned by a single column, registered on construction if it is not in the catalog."""

    def __init__(
        self, warehouse: Warehouse, name: str, schema: StructType | str, column: str
    ):
        super().__init__(warehouse, name)
        self.column = column
        layout_clause = (
            f"OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY ({column})"
        )
        if self._create(schema, self.path, layout_clause):
            self._recover_partitions()

    def append(self, df: DataFrame) -> None:
        """Append rows to their partitions."""
        df.select(*self.read().columns).write.insertInto(self.qualified)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in `df`, leaving all other partitions untouched."""
        writer = df.select(*self.read().columns).hint("rebalance", self.column).write
        writer.option("partitionOverwriteMode", "dynamic").insertInto(
            self.qualified, overwrite=True
        )

    def rewrite_folder(self) -> ManagedDirectory:
        """Return a new staging directory. Its partitions are invisible to readers until passed to `move_partition`."""
        rewrite_dirs = self.warehouse.folder.find(f"{self.name}_rewritten/v*")
        return ManagedDirectory(
            self.spark, f"{self.path}_rewritten", _get_next_version_prefix(rewrite_dirs)
        )

    def move_partition(self, location: str) -> None:
        """Atomically switch a partition's location to its rewritten directory."""
        partition = location.rpartition("/")[2]
        previous_dirs = self.warehouse.folder.find(
            f"{self.name}/{partition}"
        ) + self._rewritten(partition)
        self._point_at(location)
        # Write the marker next to the directory, because a partition overwrite deletes the directory's contents.
        self.warehouse.folder.touch(location + _PUBLISHED)
        self.warehouse.mark_superseded(previous_dirs[-1:])

    def _rewritten(self, partition: str) -> list[str]:
        markers = self.warehouse.folder.find(
            f"{self.name}_rewritten/v*/{partition}{_PUBLISHED}"
        )
        return [marker.removesuffix(_PUBLISHED) for marker in markers]

    def _recover_partitions(self) -> None:
        if self.warehouse.folder.find(f"{self.name}/{self.column}=*"):
            self._alter_partitions("RECOVER PARTITIONS")
        for location in self._rewritten(f"{self.column}=*"):
            self._alter_partitions(
                f"ADD IF NOT EXISTS {self._partition_in(location)} LOCATION {to_sql_literal(location)}"
            )
            self._point_at(location)

    def _point_at(self, location: str) -> None:
        self._alter_partitions(
            f"{self._partition_in(location)} SET LOCATION {to_sql_literal(location)}"
        )

    def _partition_in(self, location: str) -> str:
        return f"PARTITION ({self.column} = {to_sql_literal(unquote(location.rpartition('=')[2]))})"

    def _alter_partitions(self, clause: str) -> None:
        if self.format not in SELF_DESCRIBING_FORMATS:
            self.spark.sql(f"ALTER TABLE {self.qualified} {clause}")


class BatchTable(PartitionedTable):
    """An exactly-once sink for `foreachBatch` or numbered batch loads, partitioned by batch ID."""

    def __init__(self, warehouse: Warehouse, name: str, schema: StructType | str):
        super().__init__(
            warehouse, name, f"{_schema_to_ddl(schema)}, {BATCH_ID} BIGINT", BATCH_ID
        )

    def next_id(self) -> int:
        """Return the next batch ID, or 0 for a new table."""
        batch_dirs = self.warehouse.folder.find(f"{self.name}/{BATCH_ID}=*")
        return max(
            (int(batch_dir.rpartition("=")[2]) + 1 for batch_dir in batch_dirs),
            default=0,
        )

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch, overwriting the output of any previous attempt even if `df` is empty."""
        batch_dir = Folder(self.spark, f"{self.path}/{BATCH_ID}={batch_id}")
        observation = Observation()
        if is_retry := batch_dir.exists():
            df = df.observe(observation, F.count("*").alias("rows"))
        # Write by path, since inserting by table name would first list the partitions of all previous batches.
        writer = (
            df.withColumn(BATCH_ID, F.lit(batch_id).cast("long"))
            .write.format(self.format)
            .partitionBy(BATCH_ID)
        )
        if self.format in SELF_DESCRIBING_FORMATS:
            writer.mode("overwrite").option(
                "replaceWhere", f"{BATCH_ID} = {batch_id}"
            ).save(self.path)
        else:
            writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").save(
                self.path
            )
            # Dynamic overwrite skips partitions with no new rows, so an empty retry must clear its partition.
            if is_retry and not observation.get["rows"]:
                self.read().limit(0).write.format(self.format).mode("overwrite").save(
                    batch_dir.path
                )
        batch_dir.create()
        self._alter_partitions(f"ADD IF NOT EXISTS PARTITION ({BATCH_ID} = {batch_id})")

    def retire(self, batch_ids: Iterable[int]) -> None:
        """Mark the directories of batches that will never be read again as superseded."""
        for batch_id in batch_ids:
            self.warehouse.mark_superseded(
                self.warehouse.folder.find(f"{self.name}/{BATCH_ID}={batch_id}")
            )

    def read(self) -> DataFrame:
        """Read the rows of all batches."""
        return super().read().drop(BATCH_ID)

    def batches(self, first_id: int, last_id: int) -> DataFrame:
        """Read an inclusive range of batches, keeping the `batch_id` column."""
        return super().read().filter(F.col(BATCH_ID).between(first_id, last_id))

    def batch(self, batch_id: int) -> DataFrame:
        """Read a single batch. The result is empty if the batch does not exist."""
        return self.batches(batch_id, batch_id).drop(BATCH_ID)

    def before(self, batch_id: int) -> DataFrame:
        """Read the table as it was before `batch_id`, whether or not that batch has been attempted."""
        return self.batches(_BASE_BATCH_ID, batch_id - 1).drop(BATCH_ID)


class BatchStateTable(BatchTable):
    """State passed from each batch to the next. Only the last two batches need to be retained."""

    def carried_into(self, batch_id: int) -> DataFrame:
        """Read the state saved by the previous batch. The result is empty if it saved none."""
        return self.batch(batch_id - 1)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Save a batch's state and mark the state from two batches earlier as superseded."""
        super().write(df, batch_id)
        self.retire([batch_id - 2])


class RebuildableTable(Table):
    """A view over the latest generation of a `BatchTable`, registered on construction.

    A rebuild writes a new generation. Readers see the previous one until the rebuild completes.
    """

    def __init__(self, warehouse: Warehouse, name: str, schema: StructType):
        super().__init__(warehouse, name)
        self.schema = schema
        published_dirs = warehouse.folder.marked(f"{name}_g[0-9]*", _PUBLISHED)
        self._switch_to(
            max((int(path.rpartition("_g")[2]) for path in published_dirs), default=0)
        )

    @staticmethod
    def exists(warehouse: Warehouse, name: str) -> bool:
        """Return whether the warehouse contains a rebuildable table with this name."""
        return bool(warehouse.folder.find(f"{name}_g[0-9]*"))

    def rebuild(self, df: DataFrame) -> None:
        """Replace all existing batches with `df`. Subsequent batches are appended to the new generation."""
        old_table = self.batches
        new_table = self._generation(self.generation + 1)
        new_table.write(df, _BASE_BATCH_ID)
        Folder(self.spark, new_table.path).touch(_PUBLISHED)
        self._switch_to(self.generation + 1)
        self.warehouse.mark_superseded(
            self.warehouse.folder.find(f"{old_table.name}/{BATCH_ID}=*")
        )

    def _generation(self, generation: int) -> BatchTable:
        return BatchTable(self.warehouse, f"{self.name}_g{generation}", self.schema)

    def _switch_to(self, generation: int) -> None:
        self.generation, self.batches = generation, self._generation(generation)
        self._define_view(
            f"SELECT {', '.join(self.schema.names)} FROM {self.batches.qualified}"
        )


class MergeTable(Table):
    """A merge-on-read table: a view that aggregates a changelog of batches into one current row per key.

    Each column takes its value from the key's latest change, unless `folds` maps it to "sum", "min" or
    "max". A key is dropped when its merged row fails the SQL predicate `keep`. The changelog is compacted
    every `fold_every` batches, so a read never scans more batches than that. Batch IDs must be
    consecutive from 0, and `fold_every` must not change over the lifetime of the table.
    The view is registered on construction if it is not in the catalog.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: StructType | str,
        keys: Sequence[str],
        folds: Mapping[str, str] | None = None,
        keep: str = "true",
        fold_every: int = 32,
    ):
        super().__init__(warehouse, name)
        self.keys = list(keys)
        self.fold_every = fold_every
        self._changes = BatchTable(warehouse, f"{name}_changes", schema)
        columns = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        ).names
        agg_exprs = {
            column: f"max_by({column}, {BATCH_ID})"
            for column in columns
            if column not in keys
        }
        agg_exprs |= {
            column: f"{agg_func}({column})"
            for column, agg_func in (folds or {}).items()
        }
        self._values = [
            f"{agg_expr} AS {column}" for column, agg_expr in agg_exprs.items()
        ]
        self._keep = keep
        if not self.spark.catalog.tableExists(self.qualified):
            self._publish_view()

    def next_id(self) -> int:
        """Return the next batch ID, or 0 for a new table."""
        return self._changes.next_id()

    def merge(self, changes_df: DataFrame, batch_id: int) -> None:
        """Idempotently upsert a batch, which must contain at most one change per key."""
        batch_df = changes_df.withColumn(BATCH_ID, F.lit(batch_id))
        if batch_id and batch_id % self.fold_every == 0:
            batch_df = self._fold(self._log(batch_id - 1).unionByName(batch_df))
        self._changes.write(batch_df, batch_id)
        self._publish_view()
        # Once the batch after a compaction starts, the compaction can't be replayed and its inputs are obsolete.
        if (previous_id := batch_id - 1) > 0 and previous_id % self.fold_every == 0:
            self._changes.retire(range(previous_id - self.fold_every, previous_id))

    def before(self, batch_id: int, keys_df: DataFrame | None = None) -> DataFrame:
        """Read the table as it was before `batch_id`, optionally filtered to the full or partial keys in `keys_df`."""
        changelog_df = self._log(batch_id - 1)
        return self._fold(
            changelog_df
            if keys_df is None
            else changelog_df.join(keys_df, keys_df.columns, "left_semi")
        )

    def _log(self, last_id: int) -> DataFrame:
        return self._changes.batches(last_id - last_id % self.fold_every, last_id)

    def _fold(self, changelog_df: DataFrame) -> DataFrame:
        return (
            changelog_df.groupBy(*self.keys)
            .agg(*map(F.expr, self._values))
            .filter(self._keep)
        )

    def _publish_view(self) -> None:
        last = max(self.next_id() - 1, 0)
        keys = ", ".join(self.keys)
        self._define_view(
            f"SELECT * FROM (SELECT {keys}, {', '.join(self._values)} FROM {self._changes.qualified} "
            f"WHERE {BATCH_ID} BETWEEN {last - last % self.fold_every} AND {last} GROUP BY {keys}) WHERE {self._keep}"
        )
