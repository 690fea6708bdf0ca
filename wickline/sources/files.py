"""Minimal file operations for publishing to any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


class StorageDirectory:
    """A directory on the cluster's storage. No method deletes or overwrites a file."""

    def __init__(self, spark: SparkSession, path: str):
        self._locate = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._paths_of = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths
        self._as_text = getattr(
            spark._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString
        hadoop_path = self._locate(str(path))
        self._files = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path = self._files.makeQualified(hadoop_path).toString()

    def child(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.path}/{name}"

    def names(self) -> list[str]:
        """Return the entry names, or an empty list if the directory does not exist yet."""
        directory = self._locate(self.path)
        paths = (
            self._paths_of(self._files.listStatus(directory))
            if self._files.exists(directory)
            else []
        )
        if not paths:
            return []
        # Fetch one "{a,b,c}" string, since a JVM call per entry would slow a long-running stream.
        separator = f",{paths[0].getParent()}/"
        return f",{self._as_text(paths)[1:-1]}".split(separator)[1:]

    def has_file(self, name: str) -> bool:
        """Return whether the entry exists and is a file."""
        return self._files.isFile(self._locate(self.child(name)))

    def size(self, name: str) -> int:
        """Return the total size of an entry in bytes, including any nested files."""
        return self._files.getContentSummary(self._locate(self.child(name))).getLength()

    def read_text(self, name: str) -> str:
        """Read the contents of a small text file."""
        stream = self._files.open(self._locate(self.child(name)))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file by writing a temporary file and renaming it."""
        temp_path = self._locate(self.child(f"{name}.draft"))
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._locate(self.child(name))):
            raise OSError(f"Could not create {self.child(name)}")
