"""Read and write small files, such as reports, on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import math
from collections.abc import Mapping
from contextlib import closing
from decimal import Decimal
from typing import Any

import numpy as np
from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path, since Spark's writers can only produce directories."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether any file or directory matches the given path or glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return bool(file_system.globStatus(hadoop_path))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def write_text(spark: SparkSession, text: str, path: str) -> None:
    """Write a UTF-8 file, failing if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def detect_line_separator(spark: SparkSession, uri: str) -> str:
    """Detect a file's line separator by reading only its first line. Supports compressed files."""
    jvm = spark._jvm
    file_system, hadoop_path = _resolve_hadoop_path(spark, jvm.java.net.URI(uri))
    codec_factory = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        file_system.getConf()
    )
    with closing(file_system.open(hadoop_path)) as stream:
        codec = codec_factory.getCodec(hadoop_path)
        decompressed_stream = codec.createInputStream(stream) if codec else stream
        with closing(
            jvm.java.util.Scanner(decompressed_stream, "ISO-8859-1")
        ) as scanner:
            return scanner.findWithinHorizon(r"\r\n?|\n", 0) or "\n"


def to_json_compatible(value: Any) -> Any:
    """Convert ``value`` to JSON types. NaN and infinity become null, and dates become strings."""
    if hasattr(value, "_asdict"):
        return to_json_compatible(value._asdict())
    if isinstance(value, Mapping):
        return {str(key): to_json_compatible(item) for key, item in value.items()}
    if isinstance(value, list | tuple):
        return [to_json_compatible(item) for item in value]
    if isinstance(value, np.ndarray | np.generic):
        return to_json_compatible(value.tolist())
    if isinstance(value, float | Decimal):
        return float(value) if math.isfinite(value) else None
    return value if value is None or isinstance(value, int | str) else str(value)


def write_json(spark: SparkSession, document: Any, path: str) -> None:
    write_text(
        spark,
        json.dumps(to_json_compatible(document), indent=2, ensure_ascii=False) + "\n",
        path,
    )


def read_json(spark: SparkSession, path: str) -> Any:
    return json.loads(read_text(spark, path))
