"""File system operations that Spark's readers and writers do not provide."""

import os
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Folder:
    """A directory on any file system the session can access. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self._gateway = sc._gateway
        self._hadoop = sc._jvm.org.apache.hadoop.fs
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._new_path = self._hadoop.Path
        self._paths_of = self._hadoop.FileUtil.stat2Paths
        self._array_as_text = sc._jvm.org.apache.commons.lang3.ArrayUtils.toString
        self._files = self._new_path(path).getFileSystem(self._settings)
        self._root = self._files.makeQualified(self._new_path(path))
        self.path: str = self._root.toString()
        self._local_path = (
            self._root.toUri().getPath() if self.path.startswith("file:") else None
        )

    def exists(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def size(self) -> int:
        """Return the total size in bytes of all files in the directory, recursively."""
        return self._files.getContentSummary(self._root).getLength()

    def partition_values(self, column: str, parent_dir: str = ".") -> list[str]:
        """List the values of the ``column=value`` partitions directly under ``parent_dir``."""
        paths = self._paths_of(self._files.listStatus(self._child(parent_dir)))
        # Fetch the listing as one "{path,path}" string to avoid several JVM calls per entry.
        return re.findall(rf"/{column}=([^/,}}]+)[,}}]", self._array_as_text(paths))

    def write_text(self, name: str, text: str) -> None:
        stream = self._files.create(self._child(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def rename_if_free(self, source: str, target: str) -> bool:
        """Atomically rename a directory. Return False without changes if ``target`` exists."""
        try:
            if self._local_path:
                # Hadoop's local file system would fall back to copying into the existing directory.
                os.makedirs(
                    os.path.dirname(f"{self._local_path}/{target}"), exist_ok=True
                )
                os.rename(
                    f"{self._local_path}/{source}", f"{self._local_path}/{target}"
                )
            else:
                source_path = self._child(source)
                target_path = self._child(target)
                self._files.mkdirs(target_path.getParent())
                file_context = self._hadoop.FileContext.getFileContext(
                    self._root.toUri(), self._settings
                )
                file_context.rename(
                    source_path,
                    target_path,
                    self._gateway.new_array(self._hadoop.Options.Rename, 0),
                )
        except (OSError, Py4JJavaError):
            if not self.exists(target):
                raise
            return False
        return True

    @contextmanager
    def draft(self) -> Iterator[str]:
        """Yield a name for a hidden staging directory, which is deleted on exit unless renamed."""
        staging_dir = f"_draft-{uuid.uuid4().hex}"
        try:
            yield staging_dir
        finally:
            self._files.delete(self._child(staging_dir), True)

    def create(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Atomically create a directory populated by ``write_fn`` and return its path.

        An existing directory is left unchanged.
        """
        if not self.exists(name):
            with self.draft() as staging_dir:
                write_fn(f"{self.path}/{staging_dir}")
                self.rename_if_free(staging_dir, name)
        return f"{self.path}/{name}"

    def add_version(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Write the next available ``name/version=N`` using ``write_fn`` and return its path.

        The directory is committed atomically, and readers of earlier versions are unaffected.
        """
        with self.draft() as staging_dir:
            write_fn(f"{self.path}/{staging_dir}")
            existing_versions = (
                self.partition_values("version", name) if self.exists(name) else []
            )
            version = max(map(int, existing_versions), default=0) + 1
            while not self.rename_if_free(staging_dir, f"{name}/version={version}"):
                version += 1
        return f"{self.path}/{name}/version={version}"

    def _child(self, name: str):
        return self._new_path(self._root, name)
