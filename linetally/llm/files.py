"""Files that Python tasks share: read and written where the cluster keeps them."""

from __future__ import annotations

import io

import numpy as np
from pyarrow import fs


def _located(uri: str) -> tuple[fs.FileSystem, str]:
    # Hadoop writes file:/a/b for what other tools call file:///a/b.
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:"):]
    return (fs.LocalFileSystem(), uri) if "://" not in uri else fs.FileSystem.from_uri(uri)


def open_for_writing(uri: str):
    """A stream to a new file; missing parent folders are made."""
    files, path = _located(uri)
    files.create_dir(path.rpartition("/")[0], recursive=True)
    return files.open_output_stream(path)


def open_for_reading(uri: str):
    """The file's content, with random access."""
    files, path = _located(uri)
    return files.open_input_file(path)


def save_arrays(uri: str, arrays: dict[str, np.ndarray]) -> None:
    """Write one ``.npy`` file for each array below ``uri``."""
    for name, array in arrays.items():
        content = io.BytesIO()
        np.save(content, array)
        with open_for_writing(f"{uri}/{name}.npy") as out:
            out.write(content.getbuffer())


def load_array(uri: str, name: str) -> np.ndarray:
    """An array that ``save_arrays`` wrote: memory-mapped from a mounted folder, else read."""
    files, path = _located(f"{uri}/{name}.npy")
    if isinstance(files, fs.LocalFileSystem):
        return np.load(path, mmap_mode="r")
    with files.open_input_file(path) as source:
        return np.load(io.BytesIO(source.read()))
