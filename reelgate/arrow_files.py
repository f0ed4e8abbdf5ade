"""Resolves Spark paths to PyArrow filesystems for use inside tasks."""

import sys
from urllib.parse import quote

from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and the path within it for a local path or URI (HDFS, S3, etc.)."""
    scheme, separator, rest = path.partition(":/")
    if not separator or scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/") if separator else path
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:/{quote(rest, safe='/:@')}"
    )
