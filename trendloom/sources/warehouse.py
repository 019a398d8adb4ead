"""A catalog database whose tables are stored under a single root directory."""

import re
from collections.abc import Iterable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from trendloom.schemas import INPUT_SCHEMAS
from trendloom.sources.files import Folder
from trendloom.sources.inputs import require_input_path
from trendloom.sources.scratch import register_cleanup, create_scratch_dir

DEFAULT_DATABASE = "video_analytics"

_SUPERSEDED = "_SUPERSEDED"
_ATTACHED_INPUT_COMMENT = "An attached input"


class TableKindError(Exception):
    """Raised when a table name is already used by a table with a different storage layout."""


def to_sql_literal(text: str) -> str:
    """Quote and escape text as a SQL string literal, for DDL clauses that do not support parameters."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
        raise ValueError(
            f"Use only letters, digits and underscores in names, not {name!r}."
        )
    return name


class Warehouse:
    """Storage for the tables, streaming checkpoints and saved models of one deployment.

    The database is created at `root` if it does not exist. Each table supports only one writer at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        database: str = DEFAULT_DATABASE,
        table_format: str = "parquet",
    ):
        self.spark = spark
        self.folder = Folder(spark, root)
        self.root = self.folder.path
        self.database = _validate_identifier(database)
        self.table_format = _validate_identifier(table_format).lower()
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {to_sql_literal(self.root)}"
        )

    @classmethod
    def scratch(cls, spark: SparkSession, table_format: str = "parquet") -> "Warehouse":
        """Create an empty warehouse in scratch storage with a unique database name."""
        scratch_dir = create_scratch_dir(spark, "warehouse")
        warehouse = cls(spark, scratch_dir.path, scratch_dir.name, table_format)
        register_cleanup(lambda: spark.sql(f"DROP DATABASE {scratch_dir.name} CASCADE"))
        return warehouse

    def qualified(self, table: str) -> str:
        """Return the database-qualified name of a table."""
        return f"{self.database}.{_validate_identifier(table)}"

    def read(self, table: str) -> DataFrame:
        """Refresh a table's cached metadata and read its current rows."""
        self.spark.catalog.refreshTable(self.qualified(table))
        return self.spark.table(self.qualified(table))

    def attach_input(self, data_dir: str, source: str, table: str) -> None:
        """Register an input table as an external table in this warehouse, without copying it.

        If `table` is already an attached input, its location is updated. Any other existing table with that
        name raises `TableKindError`.
        """
        location = to_sql_literal(require_input_path(self.spark, data_dir, source))
        name = self.qualified(table)
        if not self.spark.catalog.tableExists(name):
            definition = f"({INPUT_SCHEMAS[source].toDDL()}) USING parquet COMMENT '{_ATTACHED_INPUT_COMMENT}'"
            self.spark.sql(
                f"CREATE EXTERNAL TABLE {name} {definition} LOCATION {location}"
            )
        elif self.spark.catalog.getTable(name).description == _ATTACHED_INPUT_COMMENT:
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")
        else:
            raise TableKindError(
                f"{name} is a table of the warehouse, so the input {source} can't take its name."
            )

    def mark_superseded(self, paths: Iterable[str]) -> None:
        """Mark directories as obsolete without deleting them, since running queries may still be reading them."""
        for path in paths:
            self.folder.touch(f"{path}/{_SUPERSEDED}")

    def superseded(self) -> list[str]:
        """List the superseded directories that are eligible for cleanup."""
        return sorted(
            self.folder.marked("*/*", _SUPERSEDED)
            + self.folder.marked("*/*/*", _SUPERSEDED)
        )

    def table_path(self, table: str) -> str:
        """Return the directory of a table."""
        return f"{self.root}/{table}"

    def checkpoint_path(self, stream_name: str) -> str:
        """Return the checkpoint directory for a stream's offsets and state."""
        return f"{self.root}/checkpoints/{stream_name}"

    def model_path(self, model_name: str) -> str:
        """Return a new timestamped path for a fitted model. Paths sort by training time."""
        return f"{self.root}/models/{model_name}/{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
