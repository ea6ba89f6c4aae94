"""Landing sources as typed bronze tables.

Landing is all-or-nothing. Every rule is evaluated inside the same projection
that converts the rows, as a ``raise_error`` branch, so one pass over the data
both converts and validates it and a single bad cell fails the write before
anything is published. The same rules, evaluated without raising, list every
offending cell (``text_rejects``) or value (``length_violations``).

Rules:
- columns bind by name: an unknown column fails, a missing nullable column is NULL;
- text cells convert to the declared type (digits for integers, the feed's
  datetime format for times);
- NOT NULL columns must be filled;
- VARCHAR(n) columns hold at most n characters, trailing spaces not counted;
- database times are rounded to whole seconds, half a second rounding up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerstack.functions.conform import text_to
from ledgerstack.functions.text import trimmed_length
from ledgerstack.functions.timeutil import round_to_second
from ledgerstack.schemas import Table


class LandingError(ValueError):
    pass


def bind_by_name(df: DataFrame, table: Table) -> dict[str, Column | None]:
    """Map each declared column to the input column of the same name (None if absent)."""
    unknown = [c for c in df.columns if c not in table.column_names]
    if unknown:
        raise LandingError(f"{table.name}: unknown source columns {unknown}")
    missing_required = [c.name for c in table.columns if c.not_null and c.name not in df.columns]
    if missing_required:
        raise LandingError(f"{table.name}: required columns missing {missing_required}")
    return {c.name: (F.col(c.name) if c.name in df.columns else None) for c in table.columns}


def _rules(table: Table, name: str, value: Column) -> list[tuple[Column, str]]:
    """(failure condition, reason) pairs for one converted column."""
    spec = table.column(name)
    out: list[tuple[Column, str]] = []
    if spec.not_null:
        out.append((value.isNull(), "is NULL"))
    if spec.max_len is not None:
        out.append((trimmed_length(value) > F.lit(spec.max_len),
                    f"is longer than {spec.max_len} characters"))
    return out


def _guard(value: Column, failures: list[tuple[Column, Column]]) -> Column:
    """``value`` unless a failure condition holds, in which case the row raises."""
    expr = None
    for cond, message in failures:
        expr = (F.when(cond, F.raise_error(message)) if expr is None
                else expr.when(cond, F.raise_error(message)))
    return value if expr is None else expr.otherwise(value)


def _message(table: Table, name: str, reason: str, cell: Column) -> Column:
    return F.concat(
        F.lit(f"{table.name}: column {name} {reason}: "),
        F.coalesce(cell.cast("string"), F.lit("NULL")),
    )


def land_text_table(df: DataFrame, table: Table, date_format: str) -> DataFrame:
    """Convert a DataFrame of text cells (a CSV or workbook feed) into ``table``'s types."""
    bound = bind_by_name(df, table)
    cols = []
    for spec in table.columns:
        cell = bound[spec.name]
        if cell is None:
            cols.append(F.lit(None).cast(spec.type).alias(spec.name))
            continue
        value, ok = text_to(cell.cast("string"), spec.type, date_format)
        failures = [(~ok, _message(table, spec.name, "does not convert", cell))]
        failures += [(c, _message(table, spec.name, r, cell)) for c, r in _rules(table, spec.name, value)]
        cols.append(_guard(value, failures).cast(spec.type).alias(spec.name))
    return df.select(cols)


def land_typed_table(df: DataFrame, table: Table) -> DataFrame:
    """Copy a typed extract into ``table``: cast to declared types, round times, check rules.

    A non-NULL value that does not fit its declared type fails the load, whatever
    the session's ANSI setting.
    """
    bound = bind_by_name(df, table)
    cols = []
    for spec in table.columns:
        cell = bound[spec.name]
        if cell is None:
            cols.append(F.lit(None).cast(spec.type).alias(spec.name))
            continue
        value = cell.try_cast(spec.type)
        failures = [(cell.isNotNull() & value.isNull(),
                     _message(table, spec.name, "does not fit its type", cell))]
        if spec.type == "timestamp_ntz":
            value = round_to_second(value)
        failures += [(c, _message(table, spec.name, r, cell)) for c, r in _rules(table, spec.name, value)]
        cols.append(_guard(value, failures).cast(spec.type).alias(spec.name))
    return df.select(cols)


def checked_rows(df: DataFrame, table: Table, date_format: str | None = None) -> DataFrame:
    """Every row converted as far as it goes, with what would make landing fail.

    Columns: ``received`` (the cells as text), ``landed`` (typed values, NULL where a cell does not
    convert) and ``reasons`` (one text per failing column, none for a sound row). Pass the date
    format for tables of text cells, none for typed extracts.
    """
    bound = bind_by_name(df, table)
    received, landed, reasons = [], [], []
    for spec in table.columns:
        cell = bound[spec.name]
        if cell is None:
            cell = F.lit(None).cast("string" if date_format else spec.type)
        if date_format:
            value, ok = text_to(cell.cast("string"), spec.type, date_format)
        else:
            value = cell.try_cast(spec.type)
            ok = cell.isNull() | value.isNotNull()
            if spec.type == "timestamp_ntz":
                value = round_to_second(value)
        reason = F.when(~ok, F.lit(f"{spec.name} does not convert"))
        for cond, why in _rules(table, spec.name, value):
            reason = reason.when(cond, F.lit(f"{spec.name} {why}"))
        received.append(cell.cast("string").alias(spec.name))
        landed.append(value.cast(spec.type).alias(spec.name))
        reasons.append(reason)
    return df.select(F.struct(*received).alias("received"), F.struct(*landed).alias("landed"),
                     F.array_compact(F.array(*reasons)).alias("reasons"))


def text_rejects(df: DataFrame, table: Table, date_format: str, feed: str,
                 id_column: str) -> DataFrame:
    """Every text cell that would make ``land_text_table`` fail, one row per cell.

    Columns: feed, the row's id cell as text, the failing column and the cell text.
    Repeated input rows give repeated output rows.
    """
    bound = bind_by_name(df, table)
    checks = []
    for spec in table.columns:
        cell = bound[spec.name]
        if cell is None:
            if spec.not_null:
                checks.append(F.struct(F.lit(spec.name).alias("column_name"),
                                       F.lit(None).cast("string").alias("value"),
                                       F.lit(True).alias("failed")))
            continue
        text = cell.cast("string")
        value, ok = text_to(text, spec.type, date_format)
        failed = ~ok
        for cond, _ in _rules(table, spec.name, value):
            failed = failed | F.coalesce(cond, F.lit(False))
        checks.append(F.struct(F.lit(spec.name).alias("column_name"),
                               text.alias("value"),
                               F.coalesce(failed, F.lit(False)).alias("failed")))
    id_text = bound[id_column].cast("string") if bound[id_column] is not None else F.lit(None)
    return (
        df.select(id_text.alias("transaction_id"),
                  F.filter(F.array(*checks), lambda s: s["failed"]).alias("bad"))
        .where(F.size("bad") > 0)
        .select(F.lit(feed).alias("feed"), "transaction_id", F.explode("bad").alias("b"))
        .select("feed", "transaction_id",
                F.col("b.column_name").alias("column_name"), F.col("b.value").alias("value"))
    )


def length_violations(df: DataFrame, table: Table, table_label: str) -> DataFrame:
    """Distinct values longer than their column's limit, with their trimmed length and row count.

    One pass over ``df``: offending cells are exploded, so only they reach the
    shuffle of the final grouping.
    """
    limited = [c for c in table.columns if c.max_len is not None and c.name in df.columns]
    if not limited:
        return df.sparkSession.createDataFrame(
            [], "table_name string, column_name string, value string, length int, n bigint")
    cells = F.array(*[
        F.struct(F.lit(c.name).alias("column_name"), F.col(c.name).cast("string").alias("value"),
                 F.lit(c.max_len).alias("limit"))
        for c in limited
    ])
    over = F.filter(cells, lambda s: trimmed_length(s["value"]) > s["limit"])
    return (
        df.select(F.explode(over).alias("c"))
        .groupBy(F.col("c.column_name").alias("column_name"), F.col("c.value").alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit(table_label).alias("table_name"), "column_name", "value",
                trimmed_length(F.col("value")).cast("int").alias("length"), "n")
    )
