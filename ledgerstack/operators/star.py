"""Gold star schema: three dimensions and one fact, with keys checked before publishing.

Builders are pure DataFrame functions. Key rules (primary key non-NULL and
unique, foreign keys present in the parent) are separate checks that return
the offending keys as DataFrames; ``require_*`` turns a non-empty result into an
error. Checks pre-aggregate the child's key column before the anti join, so a hot
key (a clearing account with a large share of all transactions) is collapsed
map-side and never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstack.schemas import (
    DIM_ACCOUNT,
    DIM_BRANCH,
    DIM_CUSTOMER,
    FACT_TRANSACTION,
    Table,
)


class KeyViolation(ValueError):
    pass


def _project(df: DataFrame, table: Table) -> DataFrame:
    return df.select([F.col(c.name).cast(c.type).alias(c.name) for c in table.columns])


def build_dim_branch(branch_clean: DataFrame) -> DataFrame:
    """One row per distinct silver branch row, names in their stored case."""
    return _project(branch_clean.distinct(), DIM_BRANCH)


def build_dim_customer(customer_clean: DataFrame, city_clean: DataFrame,
                       state_clean: DataFrame) -> DataFrame:
    """Customers with city and state names looked up.

    Each customer row pairs with every city row of its CityID and each pair with
    every state row of that city's StateID; a miss keeps the row with NULL names.
    Distinct rows are taken before the ids are dropped, then the ids go.
    """
    city = city_clean.select(
        F.col("CityID").alias("_city_id"), "CityName", F.col("StateID").alias("_state_id"))
    state = state_clean.select(F.col("StateID").alias("_state_key"), "StateName")
    looked_up = (
        customer_clean.join(city, F.col("CityID") == F.col("_city_id"), "left")
        .join(state, F.col("_state_id") == F.col("_state_key"), "left")
        .select("CustomerID", "CustomerName", "Address", "CityID", "Age", "Gender", "Email",
                "CityName", "_state_id", "StateName")
        .distinct()
    )
    return _project(looked_up, DIM_CUSTOMER)


def build_dim_account(account_clean: DataFrame) -> DataFrame:
    """One row per distinct silver account row; every status kept, text unchanged."""
    return _project(account_clean.distinct(), DIM_ACCOUNT)


def build_fact_transaction(transaction_clean: DataFrame, tasks: int | None = None) -> DataFrame:
    """One row per distinct silver transaction row, in fact column order.

    Account and branch keys are not joined in: a lookup of unique keys adds and
    drops no row, so the keys are checked by ``foreign_key_orphans`` instead.

    The de-duplication shuffle is a range partitioning on (TransactionDate,
    TransactionID): equal rows still meet in one task, and each output file then
    covers a narrow span of days, so date-range reports skip whole files and row
    groups by their statistics. The id as second key splits a busy day over many
    tasks. ``tasks`` sets their number.
    """
    ranged = transaction_clean.repartitionByRange(*([tasks] if tasks else []), "TransactionDate", "TransactionID")
    return _project(ranged.distinct(), FACT_TRANSACTION)


# -- checks -------------------------------------------------------------------

def dealt_by_key(df: DataFrame, key: str, tasks: int | None) -> DataFrame:
    """The ``key`` column, equal keys together in one of so many ``tasks``; undealt without a number."""
    keys = df.select(key)
    return keys.repartition(tasks, key) if tasks else keys


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """Key values held by more than one row, or NULL keys: columns (key_value, n)."""
    return (
        df.groupBy(F.col(key).alias("key_value"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where((F.col("n") > 1) | F.col("key_value").isNull())
    )


def foreign_key_orphans(child: DataFrame, column: str, parent: DataFrame,
                        parent_column: str, include_null: bool = False) -> DataFrame:
    """Distinct child values with no parent row, and the child rows holding each: (value, n).

    NULL references are legal to the constraint and skipped unless ``include_null``.
    """
    refs = child.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    if not include_null:
        refs = refs.where(F.col("value").isNotNull())
    keys = parent.select(F.col(parent_column).alias("value")).distinct()
    return refs.join(keys, "value", "left_anti")


def require_unique_key(df: DataFrame, table: Table) -> None:
    """Raise ``KeyViolation`` when ``table``'s key is NULL or repeated in ``df``."""
    bad = key_violations(df.select(table.key), table.key).limit(5).collect()
    if bad:
        shown = ", ".join(f"{r['key_value']} ({r['n']} rows)" for r in bad)
        raise KeyViolation(f"{table.name}: NULL or repeated {table.key}: {shown}")


def require_parents(child: DataFrame, table: Table, parents: dict[str, DataFrame]) -> None:
    """Raise ``KeyViolation`` when a non-NULL foreign key of ``child`` has no parent row."""
    for fk in table.foreign_keys:
        bad = foreign_key_orphans(child.select(fk.column), fk.column,
                                  parents[fk.parent].select(fk.parent_column),
                                  fk.parent_column).limit(5).collect()
        if bad:
            shown = ", ".join(str(r["value"]) for r in bad)
            raise KeyViolation(
                f"{table.name}.{fk.column}: values missing from {fk.parent}: {shown}")


def star_violations(tables: dict[str, DataFrame], tasks: dict[str, int] | None = None) -> DataFrame:
    """Every key and foreign-key breach among the given gold tables, as one DataFrame.

    Columns: table_name, rule (``key`` or ``<column> -> <parent>``), value (text), n.
    All checks form one plan, so a single job evaluates them. ``tasks`` deals a table's keys over so many.
    """
    parts = []
    for t in (DIM_BRANCH, DIM_CUSTOMER, DIM_ACCOUNT, FACT_TRANSACTION):
        if t.name in tables:
            parts.append(key_violations(dealt_by_key(tables[t.name], t.key, (tasks or {}).get(t.name)), t.key).select(
                F.lit(t.name).alias("table_name"), F.lit("key").alias("rule"),
                F.col("key_value").cast("string").alias("value"), F.col("n").cast("bigint")))
    for t in (DIM_ACCOUNT, FACT_TRANSACTION):
        if t.name not in tables:
            continue
        for fk in t.foreign_keys:
            if fk.parent not in tables:
                continue
            parts.append(foreign_key_orphans(
                tables[t.name].select(fk.column), fk.column,
                tables[fk.parent].select(fk.parent_column), fk.parent_column).select(
                F.lit(t.name).alias("table_name"), F.lit(f"{fk.column} -> {fk.parent}").alias("rule"),
                F.col("value").cast("string").alias("value"), F.col("n").cast("bigint")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def validate_star(tables: dict[str, DataFrame], tasks: dict[str, int] | None = None) -> None:
    """Check the gold tables against each other (keys, then references) in one job."""
    bad = star_violations(tables, tasks).limit(10).collect()
    if bad:
        shown = "; ".join(f"{r['table_name']} {r['rule']}: {r['value']} ({r['n']} rows)" for r in bad)
        raise KeyViolation(f"gold tables break their keys: {shown}")


def merge_fact_batch(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert ``batch`` into ``existing`` by TransactionID.

    The result has one row per TransactionID found in either: the batch row where
    the batch has that id, otherwise the existing row. Both inputs are in fact
    columns; the batch must already hold one row per id (see ``key_violations``).
    Only the existing rows whose ids the batch replaces are dropped, so merging
    the same batch twice gives the same table.
    """
    cols = FACT_TRANSACTION.column_names
    batch = _project(batch, FACT_TRANSACTION)
    kept = existing.join(batch.select("TransactionID"), "TransactionID", "left_anti")
    return _project(kept, FACT_TRANSACTION).unionByName(batch.select(cols))
