"""File paths of scanned rows, as the file system names them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def scanned_file_path() -> Column:
    """The path of the file a row was read from, with URI escapes undone.

    ``_metadata.file_path`` is a URI (a space reads ``%20``); decoding it gives
    the name the file system and the binary-file listing use. A literal ``+``
    is protected first, since URL decoding would turn it into a space.
    """
    return F.url_decode(F.regexp_replace(F.col("_metadata.file_path"), r"\+", "%2B"))
