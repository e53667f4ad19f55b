"""Manage small control files through the Hadoop FileSystem API, using Spark's configuration."""

from __future__ import annotations

import hashlib
import re
import uuid
from contextlib import closing

from pyspark.sql import SparkSession

from starwright.session import new_scratch_path


class Folder:
    """A folder on HDFS, an object store or a local disk. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._folder = self._new_path(path)
        self._file_system = self._folder.getFileSystem(spark._jsc.hadoopConfiguration())

    def create(self) -> None:
        self._file_system.mkdirs(self._folder)

    def exists(self) -> bool:
        return self._file_system.exists(self._folder)

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding hidden entries as Spark does."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._folder)
        names = (entries[index].getPath().getName() for index in range(len(entries)))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def last_name(self, pattern: str) -> str | None:
        """Return the last glob match in sort order, or None. Sorting in the JVM keeps the Py4J call count constant."""
        entries = self._file_system.globStatus(
            self._new_path(f"{_escape_glob(self.path)}/{pattern}")
        )
        return entries[len(entries) - 1].getPath().getName() if entries else None

    def signature(self) -> str:
        """Fingerprint this file or folder's metadata to detect added, removed or rewritten files."""
        entries = self._file_system.listStatus(self._folder)
        files = (entries[index] for index in range(len(entries)))
        metadata = sorted(
            (file.getPath().toString(), file.getLen(), file.getModificationTime())
            for file in files
        )
        return hashlib.sha256(repr(metadata).encode()).hexdigest()

    def claim(self, name: str) -> bool:
        """Try to create a subfolder and return whether this call created it. Exactly one concurrent caller succeeds.

        A temporary folder containing a unique marker file is renamed to the target path. If the target already exists,
        the temporary folder becomes a hidden subfolder of it.
        """
        marker = f"_claim-{uuid.uuid4().hex}"
        temp_path = self._new_path(self._folder, f"_draft{marker}")
        target_path = self._new_path(self._folder, name)
        self._file_system.create(self._new_path(temp_path, marker)).close()
        self._file_system.rename(temp_path, target_path)
        return self._file_system.exists(self._new_path(target_path, marker))

    def read_text(self, name: str) -> str:
        with closing(
            self._file_system.open(self._new_path(self._folder, name))
        ) as stream:
            return bytes(stream.readAllBytes()).decode()

    def add_text(self, name: str, content: str) -> None:
        """Atomically create a text file. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._new_path(self._folder, f"_draft-{uuid.uuid4().hex}")
        target_path = self._new_path(self._folder, name)
        with closing(self._file_system.create(temp_path, False)) as stream:
            stream.write(content.encode())
        if self._file_system.exists(target_path) or not self._file_system.rename(
            temp_path, target_path
        ):
            self._file_system.delete(temp_path, False)
            raise FileExistsError(f"{self.path}/{name}")


class TemporaryFolder(Folder):
    """A new folder in the shared scratch area. Only temporary folders support deletion."""

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        super().__init__(spark, new_scratch_path(spark, purpose))

    def remove(self) -> None:
        """Recursively delete the folder if it exists."""
        self._file_system.delete(self._folder, True)

    def remove_part(self, path: str) -> None:
        """Recursively delete a path inside this folder. Raise ``ValueError`` for any other path."""
        if not path.startswith(f"{self.path}/") or ".." in path.removeprefix(
            self.path
        ).split("/"):
            raise ValueError(f"{path} does not lie in {self.path}.")
        self._file_system.delete(self._new_path(path), True)


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
