"""Reading and writing single files in whatever store a URI names, from any task."""

from __future__ import annotations

import re
import uuid

from pyarrow import fs
from pyspark.sql import SparkSession


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme and authority that the cluster's Hadoop settings give it."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hadoop_path.getFileSystem(conf).makeQualified(hadoop_path).toString()


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path in it. A scheme without a file system here is an error, never a local folder."""
    scheme = re.match(r"([A-Za-z][A-Za-z0-9+.-]*):", uri)
    if scheme is None:
        if not uri.startswith("/"):
            raise ValueError(f"not an absolute path or URI: {uri}")
        return fs.LocalFileSystem(), uri
    if scheme[1].lower() == "file":
        return fs.LocalFileSystem(), re.sub(r"^file:/+", "/", uri, flags=re.IGNORECASE)
    return fs.FileSystem.from_uri(uri)


def write_bytes(uri: str, content: bytes) -> None:
    """Write one object; its folders are made first. A repeated write replaces it.

    A local file is written under another name and then renamed, so no reader sees half of it;
    object stores show an object only when it is complete.
    """
    store, path = open_store(uri)
    local = store.type_name == "local"
    store.create_dir(path.rsplit("/", 1)[0], recursive=True)
    target = f"{path}.{uuid.uuid4().hex}.part" if local else path
    with store.open_output_stream(target) as out:
        out.write(content)
    if local:
        store.move(target, path)
