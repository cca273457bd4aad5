"""File operations that Spark's readers and writers lack, implemented with the Hadoop FileSystem API."""

from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A directory on any file system that the session is configured for."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._new_path(self.path)
        self._file_system = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> str:
        """Return the path of the entry ``name``."""
        return f"{self.path}/{name}"

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._root)
        )

    def exists(self) -> bool:
        """Return whether the directory exists."""
        return self._file_system.exists(self._root)

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._file_system.getContentSummary(self._root).getLength()

    def is_empty(self) -> bool:
        """Return whether the directory has no entries."""
        return not self._file_system.listStatusIterator(self._root).hasNext()

    def has(self, name: str) -> bool:
        """Return whether the entry ``name`` exists."""
        return self._file_system.exists(self._new_path(self.child(name)))

    def has_file(self, name: str) -> bool:
        """Return whether the entry ``name`` is a regular file."""
        return self._file_system.isFile(self._new_path(self.child(name)))

    def mark(self, name: str) -> None:
        """Create the empty marker file ``name``. Raises if it exists."""
        self._file_system.create(self._new_path(self.child(name)), False).close()

    def write_text(self, name: str, text: str) -> None:
        """Write ``text`` to the small file ``name``. Raises if it exists."""
        with closing(
            self._file_system.create(self._new_path(self.child(name)), False)
        ) as file:
            file.write(text.encode())

    def read_text(self, name: str) -> str:
        """Return the content of the small file ``name``."""
        with closing(self._file_system.open(self._new_path(self.child(name)))) as file:
            return file.readAllBytes().decode()

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry. Raises if ``new_name`` exists or the rename fails."""
        source, target = (
            self._new_path(self.child(entry)) for entry in (name, new_name)
        )
        if self.has(new_name) or not self._file_system.rename(source, target):
            raise OSError(f"Cannot rename {self.child(name)} to {new_name}")
