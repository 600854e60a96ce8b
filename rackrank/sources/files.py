"""File utilities for Hadoop-compatible file systems."""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64

MAX_LINE_BYTES = 1 << 14
# Java package prefixes that identify decompression errors in a stack trace.
DECOMPRESSOR_PACKAGES = ("org.apache.hadoop.io.compress.", "java.util.zip.")


class HadoopPath:
    """A path on a Hadoop-compatible file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(jvm_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def last_match(self, pattern: str) -> HadoopPath | None:
        """Return the last glob match under this folder in sort order, or None if nothing matches."""
        matches = self._fs.globStatus((self / pattern)._path)
        return (
            HadoopPath(self._spark, matches[len(matches) - 1].getPath().toString())
            if matches
            else None
        )

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def first_line(self) -> str:
        """Return the first non-empty line of a possibly compressed text file, or an empty string if there is none."""
        jvm = self._spark._jvm
        stream = self._fs.open(self._path)
        try:
            codec_factory = getattr(
                jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
            )(self._fs.getConf())
            if codec := codec_factory.getCodec(self._path):
                stream = codec.createInputStream(stream)
            lines = (
                bytes(stream.readNBytes(MAX_LINE_BYTES)).lstrip(b"\r\n").splitlines()
            )
            return lines[0].decode("utf-8-sig", errors="replace") if lines else ""
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Create this file atomically by renaming a temporary file. The path must not already exist."""
        temp_path = self._path.suffix(f".{uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(str(self))


class ManagedFolder(HadoopPath):
    """A folder with a unique, randomly generated name. This is the only path type that supports deletion."""

    def __init__(self, parent: HadoopPath, prefix: str):
        self.name = f"{prefix}-{uuid4().hex[:12]}"
        super().__init__(parent._spark, f"{parent}/{self.name}")

    def move_to(self, target: HadoopPath) -> None:
        """Publish the folder by renaming it to `target`, which must not already exist."""
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(str(target))

    def remove(self) -> None:
        self._fs.delete(self._path, True)


def is_decompression_failure(error: Py4JJavaError) -> bool:
    """Return whether the root cause is a non-retryable decompression error rather than a storage error."""
    cause = error.java_exception
    while cause.getCause() is not None:
        cause = cause.getCause()
    stack_trace = cause.getStackTrace()
    return len(stack_trace) > 0 and stack_trace[0].getClassName().startswith(
        DECOMPRESSOR_PACKAGES
    )


def is_damaged(spark: SparkSession, path: str) -> bool:
    """Return whether a text file fails to decompress, using a full scan on the executors. Other errors propagate."""
    try:
        HadoopPath(spark, path).first_line()
        spark.read.text(path).count()
    except Py4JJavaError as error:
        if is_decompression_failure(error):
            return True
        raise
    return False


def fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """Return a metadata fingerprint that changes when any file under `paths` is added, removed or rewritten."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    count, digest = files_df.agg(
        F.count("*"), bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{count}:{digest}"
