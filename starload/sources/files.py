"""Basic file operations for any Hadoop-compatible file system."""

from posixpath import basename

from pyspark.sql import SparkSession

from starload.scratch import unique_name


class FileSystem:
    """Wrapper around the Hadoop file system for `location`. It exposes no delete operation."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._jvm = spark._jvm
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted, fully qualified paths that match a glob pattern."""
        statuses = self._fs.globStatus(self._path(pattern))
        if statuses is None:
            return []
        # Join the paths into one string in the JVM to avoid a Py4J round trip per path.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return sorted(filter(None, joined.split("\0")))

    def names(self, directory: str) -> set[str]:
        """Return the entry names in a directory, or an empty set if it does not exist."""
        return set(map(basename, self.glob(f"{directory}/*")))

    def size(self, path: str) -> int:
        """Return the total size of a file or directory in bytes."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def read_text(self, path: str) -> str:
        """Read a small text file into a string."""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        temp_path = f"{unique_name(path)}.draft"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def make_folder(self, path: str) -> None:
        """Create a directory if it does not exist."""
        self._fs.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. The target must not already exist."""
        destination = self._path(target)
        if self._fs.exists(destination) or not self._fs.rename(
            self._path(source), destination
        ):
            raise OSError(f"Cannot move {source} to {target}")
