"""A versioned Parquet table with atomic commits.

Spark cannot overwrite files it is reading, and an interrupted overwrite would leave a partially written
table. Each load therefore writes to its own folder, and becomes visible only when a versioned manifest
lists the folders that now make up the table::

    Fact_Sales/versions/0000000002.json
    Fact_Sales/data/load=.../quarter_key=20241/part-....parquet

Published files are immutable, so a DataFrame stays pinned to the version it was read from.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.folders import Folder
from starwright.schema import Field, TableSpec


class Table:
    """A table handle, pinned to the version that was latest when it was opened or that it last published.

    Only one writer at a time is supported. Publishing from a stale version raises ``FileExistsError``.

    Attributes:
        notes: Commit metadata published with the data, such as the last assigned surrogate key.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        spec: TableSpec,
        *,
        create: bool = False,
    ) -> None:
        """Open the table under ``location``. With ``create``, create an empty table if none exists."""
        self.spark = spark
        self.location = location
        self.spec = spec
        self.path = f"{location.rstrip('/')}/{spec.name}"
        self.version = 0
        self.folders: list[str] = []
        self.notes: dict[str, Any] = {}
        self._versions = Folder(spark, f"{self.path}/versions")
        if manifest := _read_latest_state(self._versions):
            self._adopt(manifest)
        elif create:
            self.publish([])
        else:
            raise FileNotFoundError(f"There is no table at {self.path}.")

    def neighbour(self, spec: TableSpec) -> Table:
        """Open another table in the same warehouse."""
        return Table(self.spark, self.location, spec)

    def read(self, partitions: Collection[Any] | None = None) -> DataFrame:
        """Read the published rows, optionally limited to the given partitions."""
        return self.read_folders(
            self.folders if partitions is None else self.folders_of(partitions)
        )

    def read_folders(self, folders: Sequence[str]) -> DataFrame:
        """Read the given data folders, whether or not they are published."""
        return self._scan(folders) if folders else self.spec.empty(self.spark)

    def folders_holding(self, filter_fn: Callable[[DataFrame], DataFrame]) -> list[str]:
        """Return the published folders containing at least one row that passes ``filter_fn``."""
        if not self.folders:
            return []
        with_folder_df = self._scan(
            self.folders,
            "regexp_extract(_metadata.file_path, '.*/(data/load=.*)/', 1) AS _folder",
        )
        matching_folders = {
            unquote(folder)
            for (folder,) in filter_fn(with_folder_df)
            .select("_folder")
            .distinct()
            .collect()
        }
        return [folder for folder in self.folders if folder in matching_folders]

    def folders_since(self, version: int) -> list[str]:
        """Return the published folders written for ``version`` or later."""
        return [
            folder
            for folder in self.folders
            if folder >= f"data/{_load_prefix(version)}"
        ]

    def folders_of(self, partitions: Collection[Any]) -> list[str]:
        """Return the published folders for the given partitions."""
        names = {f"{self.spec.partition.name}={value}" for value in partitions}
        return [folder for folder in self.folders if folder.rpartition("/")[2] in names]

    def partitions_of(self, df: DataFrame) -> list[Any]:
        """Return the distinct partition values of ``df``. At most one value per folder is collected to the driver."""
        return [
            value
            for (value,) in df.selectExpr(self.spec.partition.sql).distinct().collect()
        ]

    def cluster(self, df: DataFrame, tasks: int | None = None) -> DataFrame:
        """Add the partition column and, if ``partition.gather`` is set, repartition by it.

        With ``tasks``, range-partition into that many even ranges. Otherwise Spark rebalances partitions by size.
        """
        partition = self.spec.partition
        if not partition:
            return df
        df = df.withColumn(partition.name, F.expr(partition.sql))
        if partition.gather and tasks:
            return df.repartitionByRange(
                tasks, partition.name, *(self.spec.key or self.spec.columns)
            )
        return df.hint("rebalance", partition.name) if partition.gather else df

    def stage(self, df: DataFrame) -> list[str]:
        """Write a clustered DataFrame without publishing it, and return the staged folders."""
        folder = f"data/{_load_prefix(self.version + 1)}-{uuid.uuid4().hex}"
        path = f"{self.path}/{folder}"
        # Skip the _SUCCESS marker: a fully written folder may still fail validation.
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        if not self.spec.partition:
            writer.parquet(path)
            return [folder]
        writer.partitionBy(self.spec.partition.name).parquet(path)
        return [f"{folder}/{name}" for name in Folder(self.spark, path).names()]

    def publish(
        self, folders: Sequence[str], metadata: Mapping[str, Any] | None = None
    ) -> None:
        """Commit a new version consisting of ``folders``, merging ``metadata`` into the existing commit metadata."""
        manifest = {
            "version": self.version + 1,
            "columns": self.spec.types,
            "folders": list(folders),
            "notes": {**self.notes, **(metadata or {})},
        }
        self._versions.add_text(
            _version_file_name(manifest["version"]), json.dumps(manifest, indent=1)
        )
        self._adopt(manifest)

    def unused_paths(self) -> list[str]:
        """List old manifests and folders of superseded or failed loads. They can be deleted once no reader uses them.

        Loads that may still be running are excluded, because their folders are named for a later version.
        """
        referenced_loads = {folder.split("/")[1] for folder in self.folders}
        pending_prefix = _load_prefix(self.version + 1)
        load_folders = Folder(self.spark, f"{self.path}/data").names()
        return [
            *(
                f"{self.path}/data/{name}"
                for name in load_folders
                if name < pending_prefix and name not in referenced_loads
            ),
            *(
                f"{self._versions.path}/{name}"
                for name in self._versions.names()
                if name < _version_file_name(self.version)
            ),
        ]

    def _scan(self, folders: Sequence[str], *extra_columns: str) -> DataFrame:
        reader = self.spark.read.schema(self.spec.ddl).option(
            "basePath", f"{self.path}/data"
        )
        df = reader.parquet(*(f"{self.path}/{folder}" for folder in folders))
        return df.selectExpr(
            *(f"`{name}`" for name in self.spec.columns), *extra_columns
        )

    def _adopt(self, manifest: Mapping[str, Any]) -> None:
        if manifest["columns"] != self.spec.types:
            raise ValueError(
                f"{self.path} is stored as {manifest['columns']} but declared as {self.spec.types}."
            )
        self.version, self.folders, self.notes = (
            manifest["version"],
            manifest["folders"],
            manifest["notes"],
        )


def stored_tables(spark: SparkSession, location: str) -> Iterator[Table]:
    """Open every table in ``location`` for reading, using the schema in its manifest instead of a declared spec."""
    for name in Folder(spark, location).names():
        if manifest := _read_latest_state(Folder(spark, f"{location}/{name}/versions")):
            fields = tuple(
                Field(column, sql_type)
                for column, sql_type in manifest["columns"].items()
            )
            yield Table(spark, location, TableSpec(name, fields))


def _read_latest_state(versions_folder: Folder) -> dict[str, Any] | None:
    name = versions_folder.last_name("[0-9]*.json")
    return json.loads(versions_folder.read_text(name)) if name else None


def _version_file_name(version: int) -> str:
    return f"{version:010d}.json"


def _load_prefix(version: int) -> str:
    return f"load=v{version:010d}"
