"""File operations that the DataFrame API lacks, built on the Hadoop FileSystem API."""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping

from pyspark.sql import SparkSession

_PUBLISH_JOURNAL = "_published_with"


class Files:
    """Lists directories and reads and writes small text files, e.g. reports and commit markers."""

    def __init__(self, spark: SparkSession):
        self._gateway = spark.sparkContext._gateway
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._path = self._class("org.apache.hadoop.fs.Path")

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def require_new(self, *paths: str | None) -> None:
        """Fail fast with `FileExistsError` if any of the output paths already exists."""
        for path in paths:
            if path is not None and self.exists(path):
                raise FileExistsError(f"output path exists already: {path}")

    def names(self, directory: str) -> list[str]:
        """Return the sorted non-hidden names in a directory, or `[]` if it does not exist."""
        fs, hadoop_path = self._resolve(directory)
        if not fs.exists(hadoop_path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._resolve(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str, replace: bool = False) -> None:
        """Write to a hidden staging file and rename it, so readers never see a partial write."""
        fs, hadoop_path = self._resolve(path)
        if fs.exists(hadoop_path) and not (
            replace and fs.getFileStatus(hadoop_path).isFile()
        ):
            raise FileExistsError(f"output path exists already: {path}")
        staging_path = self.draft_of(path)
        stream = fs.create(self._path(staging_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.publish(staging_path, path, replace)

    def draft_of(self, path: str) -> str:
        """Return a unique hidden staging path in the same directory as `path`."""
        return (
            f"{self._resolve(path)[1].getParent().toString()}/.draft-{uuid.uuid4().hex}"
        )

    def publish(self, staging_path: str, path: str, replace: bool = False) -> None:
        """Rename a fully written staging file or directory to its final path."""
        fs, hadoop_path = self._resolve(path)
        rename_enum = self._class("org.apache.hadoop.fs.Options$Rename")
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE if replace else rename_enum.NONE
        file_context_class = self._class("org.apache.hadoop.fs.FileContext")
        file_context = file_context_class.getFileContext(fs.getUri(), self._conf)
        file_context.rename(self._path(staging_path), hadoop_path, options)

    def publish_together(self, staged: Mapping[str, str]) -> None:
        """Publish several outputs, given a mapping from final path to staging directory.

        The first output holds a journal of the others, which `finish_publishing` uses for recovery.
        """
        first, *others = staged
        self.write_text(
            f"{staged[first]}/{_PUBLISH_JOURNAL}",
            json.dumps({p: staged[p] for p in others}),
        )
        for path, staging_path in staged.items():
            self.publish(staging_path, path)

    def finish_publishing(self, first: str, *others: str) -> bool:
        """Resume an interrupted `publish_together` of these paths. Return whether there was one."""
        if not self.exists(f"{first}/{_PUBLISH_JOURNAL}"):
            return False
        staged = json.loads(self.read_text(f"{first}/{_PUBLISH_JOURNAL}"))
        pending = [path for path in staged if self.exists(staged[path])]
        if set(staged) != set(others) or not pending:
            return False
        for path in pending:
            self.publish(staged[path], path)
        return True

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._resolve(path)[1].toString()

    def _class(self, name: str):
        return getattr(self._gateway.jvm, name)

    def _resolve(self, path: str):
        hadoop_path = self._path(path)
        fs = hadoop_path.getFileSystem(self._conf)
        return fs, fs.makeQualified(hadoop_path)
