"""Path utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import os
import threading
import uuid
from contextlib import closing, suppress
from functools import cached_property

from pyspark.sql import SparkSession

# Serializes renames within this process, since some file systems overwrite an existing target.
_RENAME_LOCK = threading.Lock()


class Folder:
    """A path wrapper providing the small-file operations that the DataFrame API lacks."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike):
        self.spark = spark
        self.path = os.fspath(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves to the same location on every node."""
        return self._file_system.makeQualified(self._location).toString()

    def new_child(self, prefix: str) -> OwnedFolder:
        """Return a uniquely named child path."""
        return OwnedFolder(self, prefix)

    def exists(self) -> bool:
        return self._file_system.exists(self._location)

    def create(self) -> None:
        self._file_system.mkdirs(self._location)

    def subfolders(self) -> list[Folder]:
        statuses = self._file_system.listStatus(self._location)
        return [
            self / status.getPath().getName()
            for status in statuses
            if status.isDirectory()
        ]

    def size(self) -> int:
        """Return the total size in bytes of all files under this folder."""
        return self._file_system.getContentSummary(self._location).getLength()

    def move_to(self, target: Folder) -> None:
        with _RENAME_LOCK:
            if not target.exists() and self._file_system.rename(
                self._location, target._location
            ):
                return
        raise (FileExistsError if target.exists() else OSError)(
            f"Cannot move {self.path} to {target.path}."
        )

    def read_text(self, name: str) -> str:
        with closing(self._file_system.open((self / name)._location)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, name: str, text: str) -> bool:
        """Atomically create a text file if it doesn't exist. Return whether it was created."""
        with self.new_child("_draft") as temp_file:
            with closing(
                self._file_system.create(temp_file._location, False)
            ) as stream:
                stream.write(text.encode())
            try:
                temp_file._link_or_move_to(self / name)
            except FileExistsError:
                return False
        return True

    def _link_or_move_to(self, target: Folder) -> None:
        # On a locally mounted file system, a rename overwrites an existing target, whereas a hard link fails.
        if self._file_system.getUri().getScheme() == "file":
            with suppress(OSError):
                return os.link(
                    self._location.toUri().getPath(), target._location.toUri().getPath()
                )
        self.move_to(target)

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())


class OwnedFolder(Folder):
    """A uniquely named folder owned by the current run. Only owned folders can be deleted."""

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid.uuid4().hex}")

    def discard(self) -> None:
        self._file_system.delete(self._location, True)

    def __enter__(self) -> OwnedFolder:
        return self

    def __exit__(self, *exc_info) -> None:
        self.discard()
