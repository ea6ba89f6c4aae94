"""Silver builders: stack, drop exact repeats, upper-case names, rename.

One generic function builds all six silver tables from the table descriptions.
Order matters and is kept deliberately:

1. Inputs are stacked by column name (the three transaction feeds), with no
   source tag and no priority, so conflicting rows for one id all survive and
   show up in the quality checks instead of being resolved silently.
2. Exact repeats are removed comparing whole rows: case and spaces significant,
   NULL equal to NULL. Never by key.
3. Only then are the name columns upper-cased (full Unicode mapping, no
   trimming). Rows that differed only in case become identical twins here; the
   gold builders' own distinct removes them.
4. Columns are renamed to the warehouse's PascalCase names.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstack.schemas import Table


def stack(frames: list[DataFrame]) -> DataFrame:
    """Union all by column name."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def clean_table(frames: list[DataFrame], silver: Table, tasks: int | None = None) -> DataFrame:
    """Build ``silver`` from its landed bronze input(s), dealt over so many ``tasks`` if given."""
    rows = stack(frames)
    distinct = (rows.repartition(tasks, *rows.columns) if tasks else rows).distinct()
    cols = []
    for c in silver.columns:
        source = F.col(silver.renamed_from[c.name])
        if c.name in silver.upper:
            source = F.upper(source)
        cols.append(source.alias(c.name))
    return distinct.select(cols)
