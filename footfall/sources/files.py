"""File system operations that Spark's readers and writers do not provide."""

import uuid

from pyspark.sql import SparkSession


class SharedPath:
    """A path on any file system accessible through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path is a single file rather than a directory or glob pattern."""
        return self._files.isFile(self._path)

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._path).toString()

    def depth(self) -> int:
        """Return the number of path components in :meth:`qualified`."""
        return self._files.makeQualified(self._path).depth()

    def matching_names(self) -> list[str]:
        """Return the base names of the paths matching this glob pattern, in path order."""
        return [
            status.getPath().getName()
            for status in self._files.globStatus(self._path) or []
        ]

    def last_match(self) -> str | None:
        """Return the lexicographically last path matching this glob pattern, if any."""
        statuses = self._files.globStatus(self._path)
        return statuses[len(statuses) - 1].getPath().toString() if statuses else None

    def first_data_file(self) -> str | None:
        """Return the name of the first data file found at or under this path or glob, if any.

        Names starting with ``_`` or ``.`` are skipped, as they are by Spark's readers.
        """
        for status in self._files.globStatus(self._path) or []:
            file_iterator = self._files.listFiles(status.getPath(), True)
            while file_iterator.hasNext():
                name = file_iterator.next().getPath().getName()
                if not name.startswith(("_", ".")):
                    return name
        return None

    def read_text(self) -> str:
        """Read the contents of a small text file."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Atomically create a small text file. The file must not already exist."""
        temp_path = self._path_class(
            self._path.getParent(), f"_draft-{uuid.uuid4().hex}"
        )
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(self._path.toString())

    def make_folder(self) -> None:
        """Create a directory at this path if it does not exist."""
        self._files.mkdirs(self._path)

    def move_to(self, path: str) -> None:
        """Move this file or directory to ``path``, which must not already exist."""
        target = self._path_class(path)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(self._path, target):
            raise OSError(f"cannot move {self._path.toString()} to {path}")

    def delete(self) -> None:
        """Delete this path recursively."""
        self._files.delete(self._path, True)
