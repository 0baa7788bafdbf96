"""Files that tasks read and write themselves, in storage that all executors share."""

import re
from urllib.parse import urlsplit

from pyarrow import fs


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """The Arrow file system behind a Hadoop-style location, and the path within it."""
    scheme = urlsplit(location).scheme
    if scheme in ("", "file"):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", location)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", location))
