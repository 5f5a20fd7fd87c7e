"""File and directory operations for any file system Spark can access. None of them delete data."""

import uuid
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_PATHS_PER_TASK = 5_000


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._path(location).getFileSystem(hadoop_conf)

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def glob(self, pattern: str) -> list[str]:
        matches = self._system.globStatus(self._path(pattern)) or []
        return [match.getPath().toString() for match in matches]

    def count(self, pattern: str) -> int:
        return len(self._system.globStatus(self._path(pattern)) or [])

    def size(self, path: str) -> int:
        """Return the total size of a file or directory tree in bytes."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including scheme and authority."""
        return self._system.makeQualified(self._path(path)).toString()

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Write a temporary file and rename it to ``path`` once complete. ``path`` must not exist."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not self._system.rename(temp_path, self._path(path)):
            raise FileExistsError(f"{path} was written by someone else.")


def list_file_paths(df: DataFrame) -> DataFrame:
    """Return the ``path`` of each input file of ``df``, including empty files that the scan skips."""
    spark = df.sparkSession
    encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    array_seq = getattr(spark._jvm, "scala.collection.immutable.ArraySeq")
    # Keep the list in the JVM to avoid one Py4J round trip per file.
    input_files = array_seq.unsafeWrapArray(df._jdf.inputFiles())
    n_partitions = 1 + input_files.size() // _PATHS_PER_TASK
    uri_rdd = spark._jsc.sc().parallelize(input_files, n_partitions, encoder.clsTag())
    uris = spark._jsparkSession.createDataset(uri_rdd, encoder)
    path = F.url_decode(F.replace("value", F.lit("+"), F.lit("%2B")))
    return DataFrame(uris.toDF(), spark).select(path.alias("path"))


def resolve_arrow_path(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified location to an Arrow file system and path for use on executors."""
    return fs.FileSystem.from_uri(
        quote(location, safe=":/@").replace("s3a://", "s3://", 1)
    )


def open_arrow_file(location: str) -> pa.NativeFile:
    filesystem, path = resolve_arrow_path(location)
    return filesystem.open_input_file(path)


def arrow_can_read(location: str) -> bool:
    """Check if Arrow can open the file; it lacks Hadoop's credentials and some of its file systems."""
    try:
        with open_arrow_file(location):
            return True
    except (OSError, pa.ArrowException):
        return False
