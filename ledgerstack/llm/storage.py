"""Files in shared folders, from inside tasks, and rows that stand for them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerstack.session import new_folder


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``uri`` and the path in it, for use inside tasks."""
    return fs.FileSystem.from_uri(uri if ":" in uri else f"file://{uri}")


def spread(df: DataFrame, *columns: str) -> DataFrame:
    """Deal few but heavy rows, such as file names, over all shuffle partitions.

    A stated number keeps adaptive execution from merging partitions it takes for small.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)


#: ``monotonically_increasing_id`` counts the rows of each partition in so many low bits.
_ROW_BITS = 33


class BesideRows:
    """Rows about the rows of a stored table, found by tasks that read the table.

    ``items`` has the ``row`` that each is about, a ``monotonically_increasing_id`` assigned when the table
    was written. They are stored by the partition that it tells, so a task opens those of its own
    texts only, and texts need no shuffle to meet what is known about them.
    """

    def __init__(self, items: DataFrame, name: str, folder: str | None = None):
        self._folder = folder or new_folder(items.sparkSession, name)
        part = F.shiftright("row", _ROW_BITS).alias("part")
        items.select("*", part).repartition("part").sortWithinPartitions("part", "row").write.partitionBy("part").parquet(self._folder)

    def known(self, row: str) -> Column:
        """Whether anything is known about the ``row``."""
        @F.pandas_udf("boolean")
        def known(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            lists = self.reader()
            for rows in parts:
                yield pd.Series([found is not None for found in lists(rows.to_numpy())], dtype=bool)

        return known(row)

    def reader(self) -> Callable[[np.ndarray], list[dict[str, np.ndarray] | None]]:
        """For use in one task: a function of row numbers giving each one's items by column, or None."""
        system, path = open_folder(self._folder)
        parts: dict[int, dict[str, np.ndarray]] = {}

        def items(part: int) -> dict[str, np.ndarray]:
            if part not in parts:
                parts.clear()  # tables are read in order, one part after the other
                folder = f"{path}/part={part}"
                known = system.get_file_info(folder).type != fs.FileType.NotFound
                table = pq.read_table(folder, filesystem=system, partitioning=None) if known else pa.table({"row": pa.array([], pa.int64())})
                parts[part] = {c: table.column(c).to_numpy() for c in table.column_names}
            return parts[part]

        def of(rows: np.ndarray) -> list[dict[str, np.ndarray] | None]:
            found = []
            for row in rows.tolist():
                columns = items(row >> _ROW_BITS)
                first, last = np.searchsorted(columns["row"], [row, row + 1])
                found.append({c: v[first:last] for c, v in columns.items()} if last > first else None)
            return found

        return of
