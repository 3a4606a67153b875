"""Whole texts as UTF-8 bytes, handed to Python in Arrow batches.

Byte strings keep the word rules cheap: `bytes.lower` changes A-Z only, and
every non-ASCII character is made of bytes from 0x80 up, so word classes that
exclude some ASCII characters are byte classes too."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Lower-cases A-Z; everything in ASCII but letters and digits becomes a space.
_WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32
    for c in range(256)
)


def words(text: bytes) -> list[bytes]:
    """Lower-cased words: runs of ASCII letters, digits and non-ASCII characters."""
    return text.translate(_WORD_BYTES).split()


def per_text(returns: str, each: Callable[[bytes], tuple]) -> Callable[..., Column]:
    """Column function applying `each` to every whole text (null: empty).
    `returns` names and types the fields of the struct that `each` fills."""
    return per_batch(returns, lambda texts: map(each, texts))


def per_batch(returns: str, rows: Callable[[Iterable[bytes]], Iterable[tuple]]) -> Callable[..., Column]:
    """As `per_text`, for a function from a batch of texts to a tuple for each."""
    kind = to_arrow_type(StructType.fromDDL(returns))

    @F.arrow_udf(returns)
    def run(texts: pa.Array) -> pa.Array:
        columns = list(zip(*rows(t or b"" for t in texts.to_pylist()))) or [()] * kind.num_fields
        return pa.StructArray.from_arrays(
            [pa.array(c, kind.field(i).type) for i, c in enumerate(columns)], fields=list(kind))

    return lambda text: run(F.col(text).cast("binary") if isinstance(text, str) else text.cast("binary"))


def with_fields(df: DataFrame, value: Column) -> DataFrame:
    """`df` with every field of the struct `value` as a column of its own."""
    made = df.withColumn("__made", value)
    names = made.schema["__made"].dataType.names
    return made.withColumns({n: F.col("__made")[n] for n in names}).drop("__made")
