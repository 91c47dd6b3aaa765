"""File system operations that Spark's readers and writers do not provide."""

from pyspark.sql import SparkSession


class HadoopPath:
    """A Hadoop path whose URI scheme selects the file system: HDFS, object store or local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._make_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._make_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")
        self._jvm = spark._jvm
        self._path = self._make_path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def uri(self) -> str:
        """Return the fully qualified URI, so code outside the JVM resolves the same location."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def create(self) -> None:
        self._fs.mkdirs(self._path)

    def holds(self, relative_path: str) -> bool:
        return self._fs.exists(self._make_path(self._path, relative_path))

    def names(self, pattern: str = "*") -> list[str]:
        """Return entry names matching a glob, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        file_statuses = self._fs.listStatus(self._path, self._make_filter(pattern))
        # Join the paths in the JVM to avoid a Py4J round trip per path.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            file_statuses
        )
        joined_paths = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return [path.rpartition("/")[2] for path in joined_paths.split("\0") if path]

    def size(self) -> int:
        """Return the total size in bytes of all files under the path."""
        return self._fs.getContentSummary(self._path).getLength()

    def create_marker(self, name: str) -> None:
        """Create an empty marker file in the directory, failing if it already exists."""
        self._fs.create(self._make_path(self._path, name), False).close()


class OwnedFolder(HadoopPath):
    """A directory that this process will create and can safely delete. It must not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(f"{path} already exists")

    def remove(self) -> None:
        self._fs.delete(self._path, True)


class TemporaryFolder(OwnedFolder):
    """A directory created by this process and deleted on JVM exit, unless removed earlier."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.create()
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        super().remove()
        self._fs.cancelDeleteOnExit(self._path)
