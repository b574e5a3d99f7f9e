"""Sorted key arrays: counted in tasks, shuffled as packed blocks, memory-mapped by workers.

A counting task sends, for every part, one block of sorted distinct keys with
their counts instead of one row per key. The task that owns a part merges its
blocks and writes the arrays as ``.npy`` files into a folder that all workers
can open. Files are written under a temporary name and moved into place, so a
task that runs twice leaves the same file.
"""

from __future__ import annotations

import os
import uuid
from urllib.parse import unquote, urlparse

import numpy as np

BLOCKS = "part int, keys binary, counts binary"


def mounted_folder(path: str) -> str:
    """A plain folder name for ``path``; memory-mapping needs one that every worker mounts."""
    url = urlparse(path)
    if url.scheme not in ("", "file"):
        raise ValueError(f"memory-mapped arrays need a folder mounted on all workers, not {path}")
    return unquote(url.path)


def pack(keys: np.ndarray) -> bytes:
    """Sorted 64-bit keys as gaps, one plane per byte: the high planes are nearly all zero and compress away."""
    return np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(block: bytes) -> np.ndarray:
    planes = np.frombuffer(block, np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64).ravel(), dtype=np.uint64)


def add_up(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sum of their counts (one column or several)."""
    if counts is None:
        return np.unique(keys, return_counts=True)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts[order], first, axis=0) if len(keys) else counts


def save(folder: str, name: str, array: np.ndarray) -> None:
    os.makedirs(folder, exist_ok=True)
    temporary = os.path.join(folder, f".{name}.{uuid.uuid4().hex}")
    with open(temporary, "wb") as out:
        np.save(out, array)
    os.replace(temporary, os.path.join(folder, f"{name}.npy"))


def load(folder: str, name: str) -> np.ndarray:
    """The saved array, mapped rather than read unless it is tiny."""
    path = os.path.join(folder, f"{name}.npy")
    return np.load(path, mmap_mode="r" if os.path.getsize(path) > 4096 else None)


def find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Position of each wanted key in the sorted ``keys``, and whether it is there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, np.asarray(keys[at]) == wanted
