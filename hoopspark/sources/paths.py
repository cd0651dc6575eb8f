"""Files and folders on any file system that Spark can reach."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _located(path: str):
    """Hadoop's file system and path object for ``path``."""
    spark = SparkSession.active()
    located = spark._jvm.org.apache.hadoop.fs.Path(path)
    return located.getFileSystem(spark._jsc.hadoopConfiguration()), located


def exists(path: str) -> bool:
    """Whether a file or folder is at ``path``."""
    files, located = _located(path)
    return files.exists(located)


def is_folder(path: str) -> bool:
    """Whether a folder is at ``path``."""
    files, located = _located(path)
    return files.exists(located) and files.getFileStatus(located).isDirectory()


def children(path: str) -> list[str]:
    """Names in a folder in ascending order; none if it is absent."""
    files, located = _located(path)
    return sorted(s.getPath().getName() for s in files.listStatus(located)) if files.exists(located) else []


def fingerprint(path: str) -> list[tuple[str, int, int]]:
    """Name, size and time of change of all files at or below ``path``, ascending; none if it is absent."""
    files, located = _located(path)
    if not files.exists(located):
        return []
    found, listed = [], files.listFiles(located, True)
    while listed.hasNext():
        status = listed.next()
        found.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return sorted(found)


def remove(path: str) -> None:
    """Remove a folder that the caller has made."""
    files, located = _located(path)
    files.delete(located, True)


def read_line(path: str) -> str:
    """The first line of a small text file."""
    files, located = _located(path)
    java = SparkSession.active()._jvm.java.io
    reader = java.BufferedReader(java.InputStreamReader(files.open(located), "UTF-8"))
    try:
        return reader.readLine()
    finally:
        reader.close()


def create_line(path: str, text: str) -> bool:
    """Create a small text file that readers see whole or not at all; false if there is one already."""
    files, located = _located(path)
    if files.exists(located):
        return False
    spark = SparkSession.active()
    draft = located.suffix(f".{uuid.uuid4().hex}.draft")
    out = files.create(draft, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
    try:
        hadoop.FileContext.getFileContext(files.getUri(), spark._jsc.hadoopConfiguration()).rename(draft, located, options)
    except Exception:
        files.delete(draft, False)
        if files.exists(located):
            return False
        raise
    return True
