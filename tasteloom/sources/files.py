"""File operations that Spark's readers and writers do not cover, for any Hadoop file system."""

from collections.abc import Iterator

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop file system. Methods take relative paths and never delete or overwrite."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, name: str = "") -> bool:
        """Return whether the file or directory exists."""
        return self._files.exists(self._at(name))

    def names(self, name: str = "") -> list[str]:
        """Return the names of a directory's entries, or an empty list if it does not exist."""
        statuses = self._files.listStatus(self._at(name)) if self.exists(name) else []
        return [status.getPath().getName() for status in statuses]

    def read(self, name: str) -> str:
        """Read a small text file into a string."""
        stream = self._files.open(self._at(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def create(self, name: str, text: str = "") -> None:
        """Write a small text file if it does not already exist."""
        if not self.exists(name):
            stream = self._files.create(self._at(name), False)
            try:
                stream.write(text.encode())
            finally:
                stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory. Raise `FileExistsError` if the destination exists or the rename fails."""
        self._files.mkdirs(self._at(new_name).getParent())
        if self.exists(new_name) or not self._files.rename(
            self._at(name), self._at(new_name)
        ):
            raise FileExistsError(
                f"{self.path}/{name} could not become {new_name}; is another job writing there?"
            )

    def depth(self) -> int:
        """Return the directory's path depth. For a file or glob, use the nearest ancestor directory."""
        base_dir = self._files.makeQualified(self._at(""))
        while base_dir.depth() and not self._files.isDirectory(base_dir):
            base_dir = base_dir.getParent()
        return base_dir.depth()

    def list_files(self, excluded_dirs: frozenset[str]) -> Iterator[tuple[str, int]]:
        """Recursively yield the URL and size of each file at the path or glob, skipping `excluded_dirs` by name."""
        stack = list(self._files.globStatus(self._at("")) or [])
        while stack:
            status = stack.pop()
            if status.isFile():
                yield status.getPath().toUri().toString(), status.getLen()
            elif status.getPath().getName() not in excluded_dirs:
                stack.extend(self._files.listStatus(status.getPath()))

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
