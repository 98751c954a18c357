"""Columns of texts as flat arrays, a bounded part at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Characters in one part, give or take a text.
PART = 1 << 18


def code_points(texts: pa.Array, lower: bool = False) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, end of each row's text, and the code points of all rows in the part."""
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        text = text.as_py() or ""
        held.append(text.lower() if lower else text)
        size += len(held[-1])
        if size >= PART or i == len(texts) - 1:
            ends = np.cumsum([len(x) for x in held])
            yield first, ends, np.frombuffer("".join(held).encode("utf-32-le", "replace"), np.uint32)
            first, held, size = i + 1, [], 0
