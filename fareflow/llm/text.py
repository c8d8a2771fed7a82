"""Words of whole batches of texts, as bytes."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

# A-Z in lower case; every other byte, UTF-8 sequences included, stays.
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def utf8(column: pa.Array) -> Iterator[bytes]:
    """The texts of an Arrow string column in UTF-8; null counts as empty."""
    for text in column.cast(pa.large_binary()):
        yield text.as_py() or b""


def words(text: bytes) -> list[bytes]:
    """Lower-cased words; ASCII white space (20, 09-0D) separates them."""
    return text.translate(LOWER).split()
