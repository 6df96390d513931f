"""Byte-level helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, functions as F

# A-Z become a-z; every other ASCII character that is no letter or digit becomes a blank.
_ALPHANUMERIC = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def spaced_words(text: bytes | None) -> bytes:
    """Lower-cased alphanumeric words, each with one blank before it and one
    after the last, so that ``b" two words "`` only matches whole words."""
    words = (text or b"").translate(_ALPHANUMERIC).split()
    return b" " + b" ".join(words) + b" " if words else b" "


def utf8(column: Column | str) -> Column:
    """A text column as its UTF-8 bytes, which Python workers read without decoding."""
    return (F.col(column) if isinstance(column, str) else column).cast("binary")


def per_text(row: Callable[[bytes | None], tuple], kind: str, arrow: pa.StructType) -> Callable[[Column], Column]:
    """Column function that maps each text's bytes to one struct. ``kind`` and
    ``arrow`` are the struct's type in Spark's and in Arrow's terms."""

    @F.arrow_udf(kind)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = list(zip(*(row(value.as_py()) for value in batch))) or [()] * len(arrow)
            yield pa.StructArray.from_arrays(
                [pa.array(values, field.type) for values, field in zip(columns, arrow)], fields=list(arrow))

    return lambda column: apply(utf8(column))
