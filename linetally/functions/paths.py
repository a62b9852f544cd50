"""Column expressions over file URIs such as ``hdfs://host:8020/a/b.txt`` or ``file:/a/b.txt``."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from linetally.functions._col import as_col

# The scheme and authority of a URI: ``hdfs://host:port`` or just ``file:``.
_SCHEME_AUTHORITY = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def parent_directory(path: Column | str) -> Column:
    """A file's directory: its path up to, not including, the last ``/``."""
    return F.regexp_extract(as_col(path), r"^(.*)/[^/]*$", 1)


def base_name(path: Column | str) -> Column:
    """The last path segment."""
    return F.regexp_extract(as_col(path), r"([^/]*)$", 1)


def is_hidden(path: Column | str) -> Column:
    """True when the file name, or any directory segment after the scheme and
    authority, starts with ``_`` or ``.`` (``_SUCCESS``, ``.crc`` files,
    ``_temporary`` and ``.staging`` directories)."""
    local = F.regexp_replace(as_col(path), _SCHEME_AUTHORITY, "")
    return local.rlike(r"(^|/)[_.]")


def hidden_below(path: Column | str, roots: Sequence[str]) -> Column:
    """True when a file or directory name below the roots starts with ``_`` or ``.``.

    ``roots`` are plain absolute paths, without scheme, authority or wildcards
    (``linetally.sources.storage.root_paths``).  A file below several roots is
    hidden only if it is for each of them.
    """
    local = F.regexp_replace(as_col(path), _SCHEME_AUTHORITY, "")
    hidden = is_hidden(path)
    for root in roots:
        # Only names above or in a root can differ from the plain rule.
        if re.search("/[_.]", root):
            below = (local == F.lit(root)) | F.startswith(local, F.lit(f"{root}/"))
            hidden &= ~below | F.substring(local, F.lit(len(root) + 1), F.length(local)).rlike("/[_.]")
    return hidden


def decode_file_uri(path: Column | str) -> Column:
    """Undo the percent-encoding of the file paths Spark reports.

    ``_metadata.file_path`` escapes spaces and other characters as ``%XX``
    but leaves ``+`` alone; ``url_decode`` would turn that ``+`` into a space,
    so it is escaped first.
    """
    return F.url_decode(F.regexp_replace(as_col(path), r"\+", "%2B"))
