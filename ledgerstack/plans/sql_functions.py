"""The two reports as SQL table functions, callable with positional or named arguments.

``register_report_functions`` registers the gold tables as temporary views and
creates:

- ``daily_transactions(start_date DATE, end_date DATE)``
- ``balance_per_customer(name STRING)``

Arguments are meant to be bound parameters, never spliced into query text::

    spark.sql("SELECT * FROM daily_transactions(:a, :b) ORDER BY Date",
              args={"a": date(2024, 1, 18), "b": date(2024, 1, 20)})
    spark.sql("SELECT * FROM balance_per_customer(name => :n)", args={"n": "ana"})

The bodies restate ``plans.reports`` in SQL and share its text rules: the name
pattern follows the same rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerstack.functions.text import like_regex_sql

DAILY_TRANSACTIONS_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION daily_transactions(start_date DATE, end_date DATE)
RETURNS TABLE (Date DATE, TotalTransactions BIGINT, TotalAmount BIGINT)
RETURN
  SELECT CAST(TransactionDate AS DATE) AS Date, COUNT(*) AS TotalTransactions,
         SUM(CAST(Amount AS BIGINT)) AS TotalAmount
  FROM {fact}
  WHERE TransactionDate >= CAST(start_date AS TIMESTAMP_NTZ)
    AND TransactionDate < CAST(date_add(end_date, 1) AS TIMESTAMP_NTZ)
  GROUP BY CAST(TransactionDate AS DATE)
"""

BALANCE_PER_CUSTOMER_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION balance_per_customer(name STRING)
RETURNS TABLE (CustomerName STRING, AccountType STRING, InitialBalance INT, CurrentBalance BIGINT)
RETURN
  WITH moves AS (
    SELECT AccountID,
           SUM(CASE WHEN Amount IS NOT NULL AND lower(rtrim(TransactionType)) = 'deposit'
                    THEN CAST(Amount AS BIGINT) ELSE 0 END) AS cr,
           SUM(CASE WHEN Amount IS NOT NULL AND TransactionType IS NOT NULL
                     AND lower(rtrim(TransactionType)) <> 'deposit'
                    THEN CAST(Amount AS BIGINT) ELSE 0 END) AS db
    FROM {fact} WHERE AccountID IS NOT NULL GROUP BY AccountID)
  SELECT MIN(c.CustomerName) AS CustomerName, MIN(a.AccountType) AS AccountType,
         a.Balance AS InitialBalance,
         CAST(a.Balance + COALESCE(SUM(m.cr), 0) - COALESCE(SUM(m.db), 0) AS BIGINT) AS CurrentBalance
  FROM {account} a
  JOIN {customer} c ON a.CustomerID = c.CustomerID
  LEFT JOIN moves m ON a.AccountID = m.AccountID
  WHERE lower(rtrim(a.Status)) = 'active'
    AND regexp(c.CustomerName, {pattern})
  GROUP BY lower(rtrim(c.CustomerName)), lower(rtrim(a.AccountType)), a.Balance
"""


def register_report_functions(spark: SparkSession, gold: dict[str, DataFrame],
                              prefix: str = "gold_") -> None:
    """Register gold tables as ``<prefix><Table>`` views and create the report functions."""
    for name, df in gold.items():
        df.createOrReplaceTempView(f"{prefix}{name}")
    names = {"fact": f"{prefix}FactTransaction", "account": f"{prefix}DimAccount",
             "customer": f"{prefix}DimCustomer"}
    spark.sql(DAILY_TRANSACTIONS_FUNCTION.format(fact=names["fact"]))
    spark.sql(BALANCE_PER_CUSTOMER_FUNCTION.format(pattern=like_regex_sql("name"), **names))
