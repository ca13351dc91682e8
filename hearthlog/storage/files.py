"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._system.exists(self._path(path))

    def absolute(self, path: str) -> str:
        """Return the fully qualified ``path``, including its scheme, for use by other applications."""
        return self._system.makeQualified(self._path(path)).toString()

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
        path = self._path(folder)
        if not self._system.exists(path):
            return []
        entries = self._system.listStatus(path)
        return sorted(
            entries[index].getPath().getName() for index in range(len(entries))
        )

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._system.mkdirs(self._path(path))

    def rename(self, source: str, target: str) -> None:
        """Move a file or directory to ``target``, which must not already exist."""
        if self.exists(target) or not self._system.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"Could not move {source} to {target}.")

    def merge(self, source: str, target: str) -> None:
        """Move data files from ``source`` to ``target``, preserving relative paths. Safe to retry if interrupted."""
        for name in self.names(source):
            if name.startswith(("_", ".")):
                continue
            if not self.exists(f"{target}/{name}"):
                self.rename(f"{source}/{name}", f"{target}/{name}")
            elif "=" in name:
                self.merge(f"{source}/{name}", f"{target}/{name}")

    def delete(self, path: str) -> None:
        """Delete a file or directory recursively."""
        self._system.delete(self._path(path), True)

    def read_text(self, path: str) -> str:
        """Read a small text file into memory."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file, which must not already exist."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
