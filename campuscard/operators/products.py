"""A large sparse table, such as students by merchants, multiplied with itself in numpy.

Rows of the table stay sparse until a task needs them.  The product is computed
in bands of columns: a band's task streams the rows that use the band and keeps
only the band's part of the product, so its memory depends neither on the number
of rows nor, beyond one band, on that of columns.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuscard.session import ship_package

#: Cells of a band of the product, and of the rows multiplied at once.
BAND_CELLS = 12_000_000
CHUNK_CELLS = 4_000_000


def band_columns(width: int) -> int:
    """Columns in a band: at least 16 bands share a wide table, and none outgrows its memory."""
    return max(1, min(BAND_CELLS // max(width, 1), max(64, -(-width // 16))))


def dense_chunks(rows: pd.DataFrame, width: int) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Sparse rows (slots, counts) a few at a time, each time with their dense matrix."""
    step = max(1, CHUNK_CELLS // width)
    for start in range(0, len(rows), step):
        part = rows.iloc[start:start + step]
        matrix = np.zeros((len(part), width))
        line = np.repeat(np.arange(len(part)), part["slots"].map(len).to_numpy())
        matrix[line, np.concatenate(part["slots"].to_list())] = np.concatenate(part["counts"].to_list())
        yield part, matrix


def column_products(rows: DataFrame, width: int) -> DataFrame:
    """(slot, slots, counts): for every column its products with all columns that share a row with it.

    ``rows`` has ``slots`` (distinct columns, 0 to ``width`` - 1), their
    ``counts`` and a ``factor`` that weighs the row.
    """
    ship_package(rows.sparkSession)
    columns = band_columns(width)

    def multiply(key: tuple[int], batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = key[0] * columns
        total = np.zeros((min(columns, width - first), width))
        for batch in batches:
            for part, matrix in dense_chunks(batch, width):
                total += (matrix[:, first:first + columns] * part["factor"].to_numpy()[:, None]).T @ matrix
        for start in range(0, len(total), 100):
            found = [(first + start + i, np.flatnonzero(line), line[line != 0])
                     for i, line in enumerate(total[start:start + 100]) if line.any()]
            yield pd.DataFrame(found, columns=["slot", "slots", "counts"])

    bands = F.array_distinct(F.transform("slots", lambda slot: F.floor(slot / columns).cast("int")))
    return (rows.select(F.explode(bands).alias("band"), "slots", F.col("counts").cast("array<double>").alias("counts"),
                        F.col("factor").cast("double").alias("factor"))
            .groupBy("band").applyInPandas(multiply, "slot int, slots array<int>, counts array<double>"))
