"""File operations missing from the DataFrame API, for any file system configured in Spark."""

import os
import uuid

from pyspark.sql import SparkSession

STALE_TEMP_FILE_AGE_MS = 10 * 60 * 1000
"""A temp file this much older than a new one is treated as abandoned by a crashed writer."""


class Files:
    """Wrapper around the Hadoop FileSystem for ``location`` that accepts string paths."""

    def __init__(self, spark: SparkSession, location: str):
        sc = spark.sparkContext
        self._path = sc._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(location).getFileSystem(sc._jsc.hadoopConfiguration())
        self.has_hard_links = self._system.getUri().getScheme() == "file"

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def size(self, path: str) -> int:
        """Return the total size in bytes of all files under ``path``."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def subfolders(self, path: str) -> list[str]:
        """Return the immediate subdirectory names of ``path``, or ``[]`` if it does not exist."""
        entries = self._system.listStatus(self._path(path)) if self.exists(path) else []
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> bool:
        """Create a file atomically, allowing at most one concurrent writer to succeed.

        Returns False if ``path`` already exists or another writer is competing for it. Only the
        temp file written by this call is ever deleted.
        """
        parent_dir, _, name = path.rpartition("/")
        temp_path = self._path(f"{parent_dir}/_drafts/{name}.{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        try:
            publish = self._link if self.has_hard_links else self._rename_uncontested
            return publish(temp_path, self._path(path))
        finally:
            self._system.delete(temp_path, False)

    def _link(self, temp_path, target) -> bool:
        """Publish with a hard link, an atomic create-if-absent. A local rename would overwrite."""
        try:
            os.link(
                *(
                    self._system.makeQualified(path).toUri().getPath()
                    for path in (temp_path, target)
                )
            )
        except FileExistsError:
            return False
        return True

    def _rename_uncontested(self, temp_path, target) -> bool:
        """Publish by renaming, unless the target or a concurrent writer's temp file exists.

        The check is needed because object store renames also overwrite. If two writers race, the
        last to list the directory sees either the other's temp file or its published file.
        """
        stale_cutoff = (
            self._system.getFileStatus(temp_path).getModificationTime()
            - STALE_TEMP_FILE_AGE_MS
        )
        entries = self._system.listStatus(temp_path.getParent())
        active_files = {
            e.getPath().getName()
            for e in entries
            if e.getModificationTime() > stale_cutoff
        }
        conflicts = {
            name for name in active_files if name.startswith(target.getName())
        } - {temp_path.getName()}
        return not (conflicts or self._system.exists(target)) and self._system.rename(
            temp_path, target
        )
