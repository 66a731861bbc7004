"""Folder operations via the Hadoop FileSystem API, for local disk, HDFS or object stores."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextlib import closing
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A folder path resolved through the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toString()

    def depth(self) -> int:
        """Return the number of path components below the file system root."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).depth()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        return sorted(
            entry.getPath().getName() for entry in file_system.listStatus(path)
        )

    def holds(self, name: str) -> bool:
        """Return whether ``name`` exists in this folder."""
        file_system, path = (self / name)._resolve()
        return file_system.exists(path)

    def touch(self, name: str, content: bytes = b"") -> None:
        """Create a small file and any missing parent folders. Fail if the file exists."""
        file_system, path = (self / name)._resolve()
        with closing(file_system.create(path, False)) as stream:
            if content:
                stream.write(content)

    def read(self, name: str) -> bytes:
        """Read a small file into memory."""
        file_system, path = (self / name)._resolve()
        with closing(file_system.open(path)) as stream:
            return bytes(stream.readAllBytes())

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry. Raise ``OSError`` if the target exists or the rename fails."""
        (file_system, path), (_, new_path) = (self / name)._resolve(), (
            self / new_name
        )._resolve()
        if file_system.exists(new_path) or not file_system.rename(path, new_path):
            raise OSError(f"Cannot rename {name} to {new_name} in {self.path}.")

    def create_temporary(self) -> tuple[Folder, Callable[[], None]]:
        """Create a uniquely named subfolder that is deleted when the application exits.

        Returns the subfolder and a cleanup callback that deletes it early. This class
        provides no way to delete any other folder.
        """
        temp_folder = self / f"starmill-{uuid.uuid4().hex}"
        file_system, path = temp_folder._resolve()
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)

        def cleanup() -> None:
            file_system.delete(path, True)
            file_system.cancelDeleteOnExit(path)

        return temp_folder, cleanup

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
