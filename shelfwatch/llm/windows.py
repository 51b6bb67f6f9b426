"""Rolling word windows as rows, with built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def word_windows(texts: DataFrame, size: int, words: Column, *sides: Column, pad: bool = False) -> DataFrame:
    """A row per window of ``size`` words: the columns of ``texts``, position, words w0, w1, ... and gram.

    ``sides`` are arrays as long as ``words``; their values at the window's first and last word
    come as first0, last0 and so on.  With ``pad`` a window opens at every word, and those
    near the end are filled up with empty words; else texts with fewer words give none.
    """
    held = texts.select("*", words.alias("_w"), *(side.alias(f"_s{i}") for i, side in enumerate(sides)))
    if pad:
        held = held.withColumn("_w", F.concat("_w", F.array(*[F.lit("")] * (size - 1))))
    held = held.where(F.size("_w") >= size)
    count = F.size("_w") - (size - 1)
    columns = {f"w{i}": F.slice("_w", i + 1, count) for i in range(size)}
    for i in range(len(sides)):
        columns |= {f"first{i}": F.slice(f"_s{i}", 1, count), f"last{i}": F.slice(f"_s{i}", size, count)}
    zipped = F.arrays_zip(*(column.alias(name) for name, column in columns.items()))
    rows = held.select(*texts.columns, F.posexplode(zipped).alias("position", "_z"))
    names = rows.schema["_z"].dataType.names
    rows = rows.select(*texts.columns, "position", *(F.col("_z")[n].alias(c) for n, c in zip(names, columns)))
    return rows.withColumn("gram", F.xxhash64(*(f"w{i}" for i in range(size))))
