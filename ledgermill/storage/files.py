"""File operations that DataFrame readers and writers don't provide, for any Hadoop URI."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import SparkSession


def join_path(root: str, *parts: str) -> str:
    return "/".join([str(root).rstrip("/"), *parts])


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it doesn't exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it already exists."""
    create_file(spark, path, [])


def create_file(spark: SparkSession, path: str, contents: Iterable[bytes]) -> None:
    """Write a small file in chunks, failing if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        for chunk in contents:
            stream.write(chunk)
    finally:
        stream.close()


def read_file(spark: SparkSession, path: str, max_bytes: int = 2**31 - 1) -> bytes:
    """Read up to ``max_bytes`` of a file, decompressing it if its extension matches a codec."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    codecs = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        _hadoop_conf(spark)
    )
    codec = codecs.getCodec(hadoop_path)
    stream = file_system.open(hadoop_path)
    try:
        stream = stream if codec is None else codec.createInputStream(stream)
        return bytes(stream.readNBytes(max_bytes))
    finally:
        stream.close()


def remove_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a scratch directory created by this run."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.delete(hadoop_path, True)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(_hadoop_conf(spark)), hadoop_path


def _hadoop_conf(spark: SparkSession):
    return spark._jsparkSession.sessionState().newHadoopConf()
