"""Independent SQL statements of what queries return, written for DuckDB over the source tables.

Each statement reads the eight source tables by name (``src_txn``, ``feed_csv_txn``,
``feed_excel_txn``, ``src_account``, ``src_customer``, ``src_branch``, ``src_city``,
``src_state``) and restates one query's result from its definition, as a
cross-check of the Spark implementation. The layers are spelled out once as
common table expressions (``LAYER_CTES``) and each query adds its final SELECT.

DuckDB specifics: integer sums are cast back to BIGINT; upper-casing maps a sharp
s to 'SS' explicitly, as Spark's full Unicode mapping does.
"""

from __future__ import annotations

from ledgerstack.schemas import GOLD_TABLES, SILVER_TABLES

# Landed, silver and gold layers from the sources.
LAYER_CTES = r"""
excel_l AS (
  SELECT CAST(transaction_id AS BIGINT) AS transaction_id, CAST(account_id AS BIGINT) AS account_id,
         strptime(transaction_date, '%Y-%m-%d %H:%M:%S') AS transaction_date,
         CAST(amount AS INTEGER) AS amount, transaction_type, CAST(branch_id AS BIGINT) AS branch_id
  FROM feed_excel_txn),
csv_l AS (
  SELECT CAST(transaction_id AS BIGINT) AS transaction_id, CAST(account_id AS BIGINT) AS account_id,
         strptime(transaction_date, '%d-%m-%Y %H:%M:%S') AS transaction_date,
         CAST(amount AS INTEGER) AS amount, transaction_type, CAST(branch_id AS BIGINT) AS branch_id
  FROM feed_csv_txn),
db_l AS (
  SELECT transaction_id, account_id,
         CAST(date_trunc('second', transaction_date + INTERVAL 500 MILLISECOND) AS TIMESTAMP) AS transaction_date,
         amount, transaction_type, branch_id
  FROM src_txn),
account_l AS (
  SELECT account_id, customer_id, account_type, balance,
         CAST(date_trunc('second', date_opened + INTERVAL 500 MILLISECOND) AS TIMESTAMP) AS date_opened,
         status
  FROM src_account),
txn_stack AS (
  SELECT *, 'excel' AS feed FROM excel_l UNION ALL
  SELECT *, 'csv' AS feed FROM csv_l UNION ALL
  SELECT *, 'db' AS feed FROM db_l),
transaction_clean AS (
  SELECT DISTINCT transaction_id AS TransactionID, account_id AS AccountID,
         transaction_date AS TransactionDate, amount AS Amount, transaction_type AS TransactionType,
         branch_id AS BranchID
  FROM txn_stack),
account_clean AS (
  SELECT DISTINCT account_id AS AccountID, customer_id AS CustomerID, account_type AS AccountType,
         balance AS Balance, date_opened AS DateOpened, status AS Status
  FROM account_l),
customer_clean AS (
  SELECT customer_id AS CustomerID, upper(replace(customer_name, 'ß', 'ss')) AS CustomerName,
         upper(replace(address, 'ß', 'ss')) AS Address, city_id AS CityID, age AS Age,
         upper(replace(gender, 'ß', 'ss')) AS Gender, email AS Email
  FROM (SELECT DISTINCT * FROM src_customer)),
branch_clean AS (
  SELECT DISTINCT branch_id AS BranchID, branch_name AS BranchName, branch_location AS BranchLocation
  FROM src_branch),
city_clean AS (
  SELECT city_id AS CityID, upper(replace(city_name, 'ß', 'ss')) AS CityName, state_id AS StateID
  FROM (SELECT DISTINCT * FROM src_city)),
state_clean AS (
  SELECT state_id AS StateID, upper(replace(state_name, 'ß', 'ss')) AS StateName
  FROM (SELECT DISTINCT * FROM src_state)),
dim_branch AS (SELECT DISTINCT * FROM branch_clean),
dim_customer AS (
  SELECT CustomerID, CustomerName, Address, CityName, StateName, Age, Gender, Email
  FROM (SELECT DISTINCT c.CustomerID, c.CustomerName, c.Address, c.CityID, c.Age, c.Gender, c.Email,
               ci.CityName, ci.StateID, s.StateName
        FROM customer_clean c
        LEFT JOIN city_clean ci ON c.CityID = ci.CityID
        LEFT JOIN state_clean s ON ci.StateID = s.StateID)),
dim_account AS (SELECT DISTINCT * FROM account_clean),
fact AS (
  SELECT DISTINCT TransactionID, AccountID, BranchID, TransactionDate, Amount, TransactionType
  FROM transaction_clean),
fact_typed AS (
  SELECT *,
    CASE WHEN Amount IS NOT NULL AND lower(rtrim(TransactionType)) = 'deposit'
         THEN CAST(Amount AS BIGINT) ELSE 0 END AS cr,
    CASE WHEN Amount IS NOT NULL AND TransactionType IS NOT NULL
              AND lower(rtrim(TransactionType)) <> 'deposit'
         THEN CAST(Amount AS BIGINT) ELSE 0 END AS db
  FROM fact)
"""


def with_layers(select: str) -> str:
    """Prefix a final SELECT with the layer CTEs."""
    return f"WITH {LAYER_CTES.strip()}\n{select.strip()}\n"


DAILY_TRANSACTION_REPORT = with_layers("""
SELECT CAST(TransactionDate AS DATE) AS Date, CAST(count(*) AS BIGINT) AS TotalTransactions,
       CAST(sum(Amount) AS BIGINT) AS TotalAmount
FROM fact
WHERE CAST(TransactionDate AS DATE) BETWEEN DATE '2024-01-18' AND DATE '2024-01-20'
GROUP BY 1 ORDER BY 1
""")

DAILY_TOTALS_BY_BRANCH = with_layers("""
SELECT CAST(TransactionDate AS DATE) AS Date, BranchID, CAST(count(*) AS BIGINT) AS TotalTransactions,
       CAST(sum(Amount) AS BIGINT) AS TotalAmount
FROM fact WHERE TransactionDate IS NOT NULL GROUP BY 1, 2
""")

DAILY_CREDIT_DEBIT_TOTALS = with_layers("""
SELECT CAST(TransactionDate AS DATE) AS Date,
  CAST(count(*) FILTER (WHERE lower(rtrim(TransactionType)) = 'deposit') AS BIGINT) AS DepositCount,
  CAST(sum(cr) AS BIGINT) AS DepositAmount,
  CAST(count(*) FILTER (WHERE TransactionType IS NOT NULL AND lower(rtrim(TransactionType)) <> 'deposit') AS BIGINT) AS DebitCount,
  CAST(sum(db) AS BIGINT) AS DebitAmount,
  CAST(count(*) FILTER (WHERE TransactionType IS NULL) AS BIGINT) AS UntypedCount,
  CAST(sum(cr) - sum(db) AS BIGINT) AS NetFlow
FROM fact_typed WHERE TransactionDate IS NOT NULL GROUP BY 1
""")

ACCOUNT_BALANCES = with_layers("""
SELECT a.AccountID, a.CustomerID, a.Status, a.Balance AS OpeningBalance,
  CAST(coalesce(m.n, 0) AS BIGINT) AS TransactionCount, CAST(coalesce(m.cr, 0) AS BIGINT) AS Credits,
  CAST(coalesce(m.db, 0) AS BIGINT) AS Debits,
  CAST(a.Balance + coalesce(m.cr, 0) - coalesce(m.db, 0) AS BIGINT) AS CurrentBalance
FROM dim_account a
LEFT JOIN (SELECT AccountID, count(*) AS n, sum(cr) AS cr, sum(db) AS db FROM fact_typed
           WHERE AccountID IS NOT NULL GROUP BY 1) m ON a.AccountID = m.AccountID
""")

ACCOUNTS_WITHOUT_TRANSACTIONS = with_layers("""
SELECT * FROM dim_account a
WHERE NOT EXISTS (SELECT 1 FROM fact f WHERE f.AccountID = a.AccountID)
""")

TOP_ACCOUNTS_BY_VOLUME = with_layers("""
SELECT CAST(row_number() OVER (ORDER BY TotalAmount DESC, AccountID) AS INTEGER) AS Rank, *
FROM (SELECT AccountID, CAST(count(*) AS BIGINT) AS TotalTransactions,
             CAST(coalesce(sum(Amount), 0) AS BIGINT) AS TotalAmount
      FROM fact WHERE AccountID IS NOT NULL GROUP BY 1)
ORDER BY TotalAmount DESC, AccountID LIMIT 100
""")

MONTHLY_TYPE_SUMMARY = with_layers("""
SELECT CAST(date_trunc('month', TransactionDate) AS DATE) AS Month,
       lower(rtrim(TransactionType)) AS TransactionType, CAST(count(*) AS BIGINT) AS TotalTransactions,
       CAST(sum(Amount) AS BIGINT) AS TotalAmount, CAST(count(DISTINCT AccountID) AS BIGINT) AS DistinctAccounts
FROM fact WHERE TransactionDate IS NOT NULL GROUP BY 1, 2
""")

PORTFOLIO_BY_ACCOUNT_TYPE = with_layers("""
SELECT lower(rtrim(AccountType)) AS AccountType, lower(rtrim(Status)) AS Status,
       CAST(count(*) AS BIGINT) AS Accounts, CAST(count(DISTINCT CustomerID) AS BIGINT) AS Customers,
       CAST(sum(Balance) AS BIGINT) AS OpeningBalanceTotal, min(DateOpened) AS FirstOpened,
       max(DateOpened) AS LastOpened
FROM dim_account GROUP BY 1, 2
""")

BRANCH_MONTHLY_RANKING = with_layers("""
SELECT m.Month, m.BranchID, b.BranchName, m.TotalTransactions, m.TotalAmount,
       CAST(rank() OVER (PARTITION BY m.Month ORDER BY m.TotalAmount DESC) AS INTEGER) AS Rank
FROM (SELECT CAST(date_trunc('month', TransactionDate) AS DATE) AS Month, BranchID,
             CAST(count(*) AS BIGINT) AS TotalTransactions, CAST(coalesce(sum(Amount), 0) AS BIGINT) AS TotalAmount
      FROM fact WHERE TransactionDate IS NOT NULL AND BranchID IS NOT NULL GROUP BY 1, 2) m
LEFT JOIN dim_branch b ON m.BranchID = b.BranchID
""")

STATE_CITY_TOTALS = with_layers("""
SELECT c.StateName, c.CityName, CAST(count(DISTINCT c.CustomerID) AS BIGINT) AS Customers,
       CAST(count(*) AS BIGINT) AS Transactions, CAST(sum(f.Amount) AS BIGINT) AS TotalAmount
FROM fact f
LEFT JOIN dim_account a ON f.AccountID = a.AccountID
LEFT JOIN dim_customer c ON a.CustomerID = c.CustomerID
GROUP BY 1, 2
""")

CUSTOMER_SUMMARY = with_layers("""
SELECT c.CustomerID, c.CustomerName,
  CAST(coalesce(s.Accounts, 0) AS BIGINT) AS Accounts, CAST(coalesce(s.ActiveAccounts, 0) AS BIGINT) AS ActiveAccounts,
  CAST(coalesce(s.OpeningBalanceTotal, 0) AS BIGINT) AS OpeningBalanceTotal,
  CAST(coalesce(s.Transactions, 0) AS BIGINT) AS Transactions, CAST(coalesce(s.GrossAmount, 0) AS BIGINT) AS GrossAmount,
  s.LastTransactionDate
FROM dim_customer c
LEFT JOIN (
  SELECT a.CustomerID, count(*) AS Accounts,
         count(*) FILTER (WHERE lower(rtrim(a.Status)) = 'active') AS ActiveAccounts,
         sum(a.Balance) AS OpeningBalanceTotal, sum(t.n) AS Transactions, sum(t.amt) AS GrossAmount,
         max(t.last) AS LastTransactionDate
  FROM dim_account a
  LEFT JOIN (SELECT AccountID, count(*) AS n, sum(Amount) AS amt, max(TransactionDate) AS last
             FROM fact GROUP BY 1) t ON a.AccountID = t.AccountID
  WHERE a.CustomerID IS NOT NULL GROUP BY 1) s ON c.CustomerID = s.CustomerID
""")

MONTHLY_ACCOUNT_STATEMENT = with_layers("""
SELECT m.AccountID, m.Month, m.TransactionCount,
  CAST(a.Balance + coalesce(sum(m.cr - m.db) OVER w, 0) AS BIGINT) AS OpeningBalance,
  m.cr AS Credits, m.db AS Debits,
  CAST(a.Balance + coalesce(sum(m.cr - m.db) OVER w, 0) + m.cr - m.db AS BIGINT) AS ClosingBalance
FROM (SELECT AccountID, CAST(date_trunc('month', TransactionDate) AS DATE) AS Month,
             CAST(count(*) AS BIGINT) AS TransactionCount, CAST(sum(cr) AS BIGINT) AS cr, CAST(sum(db) AS BIGINT) AS db
      FROM fact_typed WHERE TransactionDate IS NOT NULL AND AccountID IS NOT NULL GROUP BY 1, 2) m
JOIN dim_account a ON a.AccountID = m.AccountID
WINDOW w AS (PARTITION BY m.AccountID ORDER BY m.Month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
""")

RUNNING_ACCOUNT_BALANCE = with_layers("""
SELECT f.TransactionID, f.AccountID, f.TransactionDate, f.Amount, f.TransactionType,
  CAST(a.Balance + sum(f.cr - f.db) OVER (PARTITION BY f.AccountID ORDER BY f.TransactionDate, f.TransactionID
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS BalanceAfter
FROM fact_typed f JOIN dim_account a ON a.AccountID = f.AccountID
WHERE f.TransactionDate IS NOT NULL
""")

CUSTOMER_BALANCE_REPORT_ALL_NAMES = with_layers("""
SELECT min(c.CustomerName) AS CustomerName, min(a.AccountType) AS AccountType, a.Balance AS InitialBalance,
       CAST(a.Balance + coalesce(sum(m.cr), 0) - coalesce(sum(m.db), 0) AS BIGINT) AS CurrentBalance
FROM dim_account a
JOIN dim_customer c ON a.CustomerID = c.CustomerID
LEFT JOIN (SELECT AccountID, sum(cr) AS cr, sum(db) AS db FROM fact_typed GROUP BY 1) m
  ON a.AccountID = m.AccountID
WHERE lower(rtrim(a.Status)) = 'active' AND c.CustomerName IS NOT NULL
GROUP BY lower(rtrim(c.CustomerName)), lower(rtrim(a.AccountType)), a.Balance
""")

CUSTOMER_NAME_SEARCH_ALL_NAMES = with_layers("""
SELECT CustomerID, CustomerName, CityName, StateName FROM dim_customer WHERE CustomerName IS NOT NULL
""")

TABLE_ROW_COUNTS = """
SELECT 'feed_excel_txn' AS table_name, CAST(count(*) AS BIGINT) AS n FROM feed_excel_txn UNION ALL
SELECT 'feed_csv_txn', count(*) FROM feed_csv_txn UNION ALL
SELECT 'src_txn', count(*) FROM src_txn UNION ALL
SELECT 'src_account', count(*) FROM src_account UNION ALL
SELECT 'src_customer', count(*) FROM src_customer UNION ALL
SELECT 'src_branch', count(*) FROM src_branch UNION ALL
SELECT 'src_city', count(*) FROM src_city UNION ALL
SELECT 'src_state', count(*) FROM src_state
"""

_SOURCE_COLUMNS = {
    "feed_excel_txn": ["transaction_id", "account_id", "transaction_date", "amount",
                       "transaction_type", "branch_id"],
    "feed_csv_txn": ["transaction_id", "account_id", "transaction_date", "amount",
                     "transaction_type", "branch_id"],
    "src_txn": ["transaction_id", "account_id", "transaction_date", "amount", "transaction_type",
                "branch_id"],
    "src_account": ["account_id", "customer_id", "account_type", "balance", "date_opened", "status"],
    "src_customer": ["customer_id", "customer_name", "address", "city_id", "age", "gender", "email"],
    "src_branch": ["branch_id", "branch_name", "branch_location"],
    "src_city": ["city_id", "city_name", "state_id"],
    "src_state": ["state_id", "state_name"],
}


def _null_counts(pairs: list[tuple[str, str]]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
        f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS n FROM {t}"
        for t, c in pairs
    )


NULL_PROFILE = (
    "SELECT * FROM (\n"
    + _null_counts([(t, c) for t, cols in _SOURCE_COLUMNS.items() for c in cols])
    + "\n) WHERE n > 0"
)

NOT_NULL_VIOLATIONS = _null_counts([
    ("feed_excel_txn", "transaction_id"), ("feed_csv_txn", "transaction_id"),
    ("src_txn", "transaction_id"), ("src_account", "account_id"), ("src_customer", "customer_id"),
    ("src_branch", "branch_id"), ("src_city", "city_id"), ("src_city", "state_id"),
    ("src_state", "state_id"),
])

DUPLICATE_KEY_REPORT = with_layers("""
SELECT transaction_id, CAST(count(*) - 1 AS BIGINT) AS n FROM txn_stack GROUP BY 1 HAVING count(*) > 1
""")

UPPERCASE_VIOLATIONS = """
SELECT column_name, value, CAST(count(*) AS BIGINT) AS n FROM (
  SELECT 'customer_name' AS column_name, customer_name AS value FROM src_customer UNION ALL
  SELECT 'address', address FROM src_customer UNION ALL
  SELECT 'gender', gender FROM src_customer)
WHERE value IS NOT NULL AND value <> upper(replace(value, 'ß', 'ss'))
GROUP BY 1, 2
"""

ORPHAN_KEY_REPORT = """
SELECT city_id, CAST(count(*) AS BIGINT) AS n FROM src_customer c
WHERE NOT EXISTS (SELECT 1 FROM src_city s WHERE s.city_id = c.city_id)
GROUP BY 1
"""

LENGTH_LIMIT_VIOLATIONS = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, "
    f"CAST(length(rtrim({c})) AS INTEGER) AS length, CAST(count(*) AS BIGINT) AS n "
    f"FROM {t} WHERE length(rtrim({c})) > {n} GROUP BY {c}"
    for t, c, n in [
        ("feed_excel_txn", "transaction_type", 50), ("feed_csv_txn", "transaction_type", 50),
        ("src_txn", "transaction_type", 50), ("src_account", "account_type", 10),
        ("src_account", "status", 10), ("src_customer", "customer_name", 50),
        ("src_customer", "age", 3), ("src_customer", "gender", 10), ("src_customer", "email", 50),
        ("src_branch", "branch_name", 50), ("src_branch", "branch_location", 50),
        ("src_city", "city_name", 50), ("src_state", "state_name", 50),
    ]
)

SPELLING_VARIANTS_REPORT = """
SELECT table_name, column_name, value, lower(rtrim(value)) AS normalized, CAST(count(*) AS BIGINT) AS n FROM (
  SELECT 'transactions' AS table_name, 'transaction_type' AS column_name, transaction_type AS value FROM feed_excel_txn UNION ALL
  SELECT 'transactions', 'transaction_type', transaction_type FROM feed_csv_txn UNION ALL
  SELECT 'transactions', 'transaction_type', transaction_type FROM src_txn UNION ALL
  SELECT 'src_account', 'account_type', account_type FROM src_account UNION ALL
  SELECT 'src_account', 'status', status FROM src_account UNION ALL
  SELECT 'src_customer', 'gender', gender FROM src_customer)
GROUP BY 1, 2, 3
"""

FEED_OVERLAP_RECONCILIATION = with_layers("""
SELECT in_excel, in_csv, in_db, CAST(count(*) AS BIGINT) AS ids, CAST(sum(landed) AS BIGINT) AS landed_rows,
       CAST(sum(versions) AS BIGINT) AS distinct_rows
FROM (SELECT transaction_id, bool_or(feed = 'excel') AS in_excel, bool_or(feed = 'csv') AS in_csv,
             bool_or(feed = 'db') AS in_db, count(*) AS landed,
             count(DISTINCT (account_id, transaction_date, amount, transaction_type, branch_id)) AS versions
      FROM txn_stack GROUP BY 1)
GROUP BY 1, 2, 3
""")

PRIMARY_KEY_VIOLATIONS = with_layers("""
SELECT 'DimBranch' AS table_name, BranchID AS key_value, CAST(count(*) AS BIGINT) AS n FROM dim_branch GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'DimCustomer', CustomerID, count(*) FROM dim_customer GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'DimAccount', AccountID, count(*) FROM dim_account GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'FactTransaction', TransactionID, count(*) FROM fact GROUP BY 2 HAVING count(*) > 1
""")

FOREIGN_KEY_VIOLATIONS = with_layers("""
SELECT 'DimAccount' AS table_name, 'CustomerID' AS column_name, CustomerID AS value, CAST(count(*) AS BIGINT) AS n
FROM dim_account a WHERE CustomerID IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dim_customer c WHERE c.CustomerID = a.CustomerID) GROUP BY 3
UNION ALL
SELECT 'FactTransaction', 'AccountID', AccountID, count(*) FROM fact f WHERE AccountID IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dim_account a WHERE a.AccountID = f.AccountID) GROUP BY 3
UNION ALL
SELECT 'FactTransaction', 'BranchID', BranchID, count(*) FROM fact f WHERE BranchID IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dim_branch b WHERE b.BranchID = f.BranchID) GROUP BY 3
""")

HEAVY_HITTER_ACCOUNTS = with_layers("""
SELECT AccountID, count(*) / (SELECT count(*) FROM fact) AS share
FROM fact WHERE AccountID IS NOT NULL GROUP BY 1
HAVING count(*) / (SELECT count(*) FROM fact) >= 0.01
""")

INGEST_CSV_TRANSACTIONS = with_layers("SELECT * FROM csv_l")
INGEST_EXCEL_TRANSACTIONS = with_layers("SELECT * FROM excel_l")
INGEST_DB_TRANSACTIONS = with_layers("SELECT * FROM db_l")
INGEST_DB_ACCOUNTS = with_layers("SELECT * FROM account_l")
INGEST_DB_CUSTOMERS = "SELECT * FROM src_customer"
INGEST_DB_BRANCHES = "SELECT * FROM src_branch"
INGEST_DB_CITIES = "SELECT * FROM src_city"
INGEST_DB_STATES = "SELECT * FROM src_state"

CLEAN_TRANSACTIONS = with_layers("SELECT * FROM transaction_clean")
CLEAN_ACCOUNTS = with_layers("SELECT * FROM account_clean")
CLEAN_CUSTOMERS = with_layers("SELECT * FROM customer_clean")
CLEAN_BRANCHES = with_layers("SELECT * FROM branch_clean")
CLEAN_CITIES = with_layers("SELECT * FROM city_clean")
CLEAN_STATES = with_layers("SELECT * FROM state_clean")
BUILD_DIM_BRANCH = with_layers("SELECT * FROM dim_branch")
BUILD_DIM_CUSTOMER = with_layers("SELECT * FROM dim_customer")
BUILD_DIM_ACCOUNT = with_layers("SELECT * FROM dim_account")
BUILD_FACT_TRANSACTION = with_layers("SELECT * FROM fact")

BRONZE_REFRESH = """
SELECT 'transaction_excel_raw' AS table_name, CAST(count(*) AS BIGINT) AS rows_loaded FROM feed_excel_txn UNION ALL
SELECT 'transaction_csv_raw', count(*) FROM feed_csv_txn UNION ALL
SELECT 'transaction_db_raw', count(*) FROM src_txn UNION ALL
SELECT 'account_db_raw', count(*) FROM src_account UNION ALL
SELECT 'customer_db_raw', count(*) FROM src_customer UNION ALL
SELECT 'branch_db_raw', count(*) FROM src_branch UNION ALL
SELECT 'city_db_raw', count(*) FROM src_city UNION ALL
SELECT 'state_db_raw', count(*) FROM src_state
"""

SILVER_REFRESH = with_layers("""
SELECT 'TransactionClean' AS table_name, CAST(count(*) AS BIGINT) AS rows_written FROM transaction_clean UNION ALL
SELECT 'AccountClean', count(*) FROM account_clean UNION ALL
SELECT 'CustomerClean', count(*) FROM customer_clean UNION ALL
SELECT 'BranchClean', count(*) FROM branch_clean UNION ALL
SELECT 'CityClean', count(*) FROM city_clean UNION ALL
SELECT 'StateClean', count(*) FROM state_clean
""")

GOLD_REFRESH = with_layers("""
SELECT 'DimBranch' AS table_name, CAST(count(*) AS BIGINT) AS rows_written FROM dim_branch UNION ALL
SELECT 'DimCustomer', count(*) FROM dim_customer UNION ALL
SELECT 'DimAccount', count(*) FROM dim_account UNION ALL
SELECT 'FactTransaction', count(*) FROM fact
""")

STREAM_INGEST_TRANSACTIONS = with_layers("""
SELECT DISTINCT transaction_id AS TransactionID, account_id AS AccountID, transaction_date AS TransactionDate,
       amount AS Amount, transaction_type AS TransactionType, branch_id AS BranchID FROM db_l
""")

STREAM_DAILY_TOTALS = with_layers("""
SELECT CAST(transaction_date AS DATE) AS Date, CAST(count(*) AS BIGINT) AS TotalTransactions,
       CAST(sum(amount) AS BIGINT) AS TotalAmount
FROM (SELECT DISTINCT * FROM db_l) WHERE transaction_date IS NOT NULL GROUP BY 1
""")

STREAM_ACCOUNT_BALANCES = with_layers("""
SELECT account_id AS AccountID, CAST(count(*) AS BIGINT) AS TransactionCount,
  CAST(sum(CASE WHEN amount IS NOT NULL AND lower(rtrim(transaction_type)) = 'deposit' THEN amount ELSE 0 END) AS BIGINT) AS Credits,
  CAST(sum(CASE WHEN amount IS NOT NULL AND transaction_type IS NOT NULL AND lower(rtrim(transaction_type)) <> 'deposit' THEN amount ELSE 0 END) AS BIGINT) AS Debits,
  CAST(sum(CASE WHEN amount IS NOT NULL AND lower(rtrim(transaction_type)) = 'deposit' THEN amount ELSE 0 END)
     - sum(CASE WHEN amount IS NOT NULL AND transaction_type IS NOT NULL AND lower(rtrim(transaction_type)) <> 'deposit' THEN amount ELSE 0 END) AS BIGINT) AS Net
FROM (SELECT DISTINCT * FROM db_l) WHERE account_id IS NOT NULL GROUP BY 1
""")

STREAM_QUALITY_COUNTERS = """
SELECT 'rows' AS metric, CAST(NULL AS VARCHAR) AS column_name, CAST(count(*) AS BIGINT) AS n FROM src_txn
UNION ALL SELECT 'nulls', 'transaction_id', count(*) FILTER (WHERE transaction_id IS NULL) FROM src_txn
UNION ALL SELECT 'nulls', 'account_id', count(*) FILTER (WHERE account_id IS NULL) FROM src_txn
UNION ALL SELECT 'nulls', 'transaction_date', count(*) FILTER (WHERE transaction_date IS NULL) FROM src_txn
UNION ALL SELECT 'nulls', 'amount', count(*) FILTER (WHERE amount IS NULL) FROM src_txn
UNION ALL SELECT 'nulls', 'transaction_type', count(*) FILTER (WHERE transaction_type IS NULL) FROM src_txn
UNION ALL SELECT 'nulls', 'branch_id', count(*) FILTER (WHERE branch_id IS NULL) FROM src_txn
"""

STREAM_FACT_MERGE = with_layers("""
SELECT DISTINCT transaction_id AS TransactionID, account_id AS AccountID, branch_id AS BranchID,
       transaction_date AS TransactionDate, amount AS Amount, transaction_type AS TransactionType FROM db_l
""")

WAREHOUSE_DAILY_REFRESH = with_layers("""
SELECT 'bronze' AS layer, 'transaction_excel_raw' AS table_name, CAST(count(*) AS BIGINT) AS rows_written FROM feed_excel_txn UNION ALL
SELECT 'bronze', 'transaction_csv_raw', count(*) FROM feed_csv_txn UNION ALL
SELECT 'bronze', 'transaction_db_raw', count(*) FROM src_txn UNION ALL
SELECT 'bronze', 'account_db_raw', count(*) FROM src_account UNION ALL
SELECT 'bronze', 'customer_db_raw', count(*) FROM src_customer UNION ALL
SELECT 'bronze', 'branch_db_raw', count(*) FROM src_branch UNION ALL
SELECT 'bronze', 'city_db_raw', count(*) FROM src_city UNION ALL
SELECT 'bronze', 'state_db_raw', count(*) FROM src_state UNION ALL
SELECT 'silver', 'TransactionClean', count(*) FROM transaction_clean UNION ALL
SELECT 'silver', 'AccountClean', count(*) FROM account_clean UNION ALL
SELECT 'silver', 'CustomerClean', count(*) FROM customer_clean UNION ALL
SELECT 'silver', 'BranchClean', count(*) FROM branch_clean UNION ALL
SELECT 'silver', 'CityClean', count(*) FROM city_clean UNION ALL
SELECT 'silver', 'StateClean', count(*) FROM state_clean UNION ALL
SELECT 'gold', 'DimBranch', count(*) FROM dim_branch UNION ALL
SELECT 'gold', 'DimCustomer', count(*) FROM dim_customer UNION ALL
SELECT 'gold', 'DimAccount', count(*) FROM dim_account UNION ALL
SELECT 'gold', 'FactTransaction', count(*) FROM fact
""")

DORMANT_ACCOUNT_ACTIVITY = with_layers("""
SELECT a.AccountID, a.CustomerID, a.Status, a.DateOpened, CAST(count(*) AS BIGINT) AS Transactions,
       CAST(sum(f.Amount) AS BIGINT) AS GrossAmount, min(f.TransactionDate) AS FirstTransactionDate,
       max(f.TransactionDate) AS LastTransactionDate
FROM dim_account a JOIN fact f ON f.AccountID = a.AccountID
WHERE lower(rtrim(a.Status)) IN ('dormant', 'closed')
GROUP BY a.AccountID, a.CustomerID, a.Status, a.DateOpened
""")

def _findings_sql(tables, sources: dict[str, str]) -> str:
    """Findings (row_count, nulls, duplicate_pk, uppercase_issues, fk_issues) over CTE tables."""
    parts = []
    for t in tables:
        src = sources[t.name]
        parts.append(f"SELECT '{t.name}' AS table_name, 'row_count' AS check_name, "
                     f"CAST(NULL AS VARCHAR) AS column_name, CAST(NULL AS VARCHAR) AS value, "
                     f"CAST(count(*) AS BIGINT) AS n FROM {src}")
        for c in t.column_names:
            parts.append(f"SELECT * FROM (SELECT '{t.name}', 'nulls', '{c}', CAST(NULL AS VARCHAR), "
                         f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS n FROM {src}) WHERE n > 0")
        parts.append(f"SELECT '{t.name}', 'duplicate_pk', '{t.key}', CAST({t.key} AS VARCHAR), "
                     f"CAST(count(*) - 1 AS BIGINT) FROM {src} GROUP BY {t.key} HAVING count(*) > 1")
        for c in t.upper:
            parts.append(f"SELECT '{t.name}', 'uppercase_issues', '{c}', {c}, CAST(count(*) AS BIGINT) "
                         f"FROM {src} WHERE {c} IS NOT NULL AND {c} <> upper(replace({c}, 'ß', 'ss')) "
                         f"GROUP BY {c}")
        for fk in t.foreign_keys:
            parent = sources[fk.parent]
            parts.append(f"SELECT '{t.name}', 'fk_issues', '{fk.column}', CAST({fk.column} AS VARCHAR), "
                         f"CAST(count(*) AS BIGINT) FROM {src} x WHERE NOT EXISTS (SELECT 1 FROM {parent} p "
                         f"WHERE p.{fk.parent_column} = x.{fk.column}) GROUP BY {fk.column}")
    return "\nUNION ALL\n".join(parts)


def _quality_sql() -> tuple[str, str]:
    silver_src = {"TransactionClean": "transaction_clean", "AccountClean": "account_clean",
                  "CustomerClean": "customer_clean", "BranchClean": "branch_clean",
                  "CityClean": "city_clean", "StateClean": "state_clean"}
    gold_src = {"DimBranch": "dim_branch", "DimCustomer": "dim_customer",
                "DimAccount": "dim_account", "FactTransaction": "fact"}
    return (with_layers(_findings_sql(SILVER_TABLES, silver_src)),
            with_layers(_findings_sql(GOLD_TABLES, gold_src)))


SILVER_QUALITY_REPORT, GOLD_QUALITY_REPORT = _quality_sql()

FEED_CONFLICTS = with_layers("""
SELECT v.transaction_id, v.versions, f.feeds, v.differing_columns
FROM (SELECT transaction_id, CAST(count(*) AS BIGINT) AS versions,
             list_sort(list_filter([
      CASE WHEN count(DISTINCT account_id) > 1 OR (count(account_id) > 0 AND count(account_id) < count(*)) THEN 'account_id' END,
      CASE WHEN count(DISTINCT amount) > 1 OR (count(amount) > 0 AND count(amount) < count(*)) THEN 'amount' END,
      CASE WHEN count(DISTINCT branch_id) > 1 OR (count(branch_id) > 0 AND count(branch_id) < count(*)) THEN 'branch_id' END,
      CASE WHEN count(DISTINCT transaction_date) > 1 OR (count(transaction_date) > 0 AND count(transaction_date) < count(*)) THEN 'transaction_date' END,
      CASE WHEN count(DISTINCT transaction_type) > 1 OR (count(transaction_type) > 0 AND count(transaction_type) < count(*)) THEN 'transaction_type' END], lambda x: x IS NOT NULL)) AS differing_columns
      FROM (SELECT DISTINCT transaction_id, account_id, transaction_date, amount, transaction_type, branch_id
            FROM txn_stack)
      GROUP BY transaction_id HAVING count(*) > 1) v
JOIN (SELECT transaction_id, list_sort(list_distinct(list(feed))) AS feeds FROM txn_stack GROUP BY 1) f
  ON f.transaction_id = v.transaction_id
""")

CUSTOMER_HOUSEHOLD_GROUPS = """
WITH RECURSIVE keys AS (
  SELECT DISTINCT customer_id AS id, 'e:' || lower(trim(email)) AS k FROM src_customer WHERE email IS NOT NULL
  UNION
  SELECT DISTINCT customer_id, 'a:' || CAST(city_id AS VARCHAR) || ':' || upper(replace(trim(address), 'ß', 'ss'))
  FROM src_customer WHERE address IS NOT NULL AND city_id IS NOT NULL),
roots AS (SELECT k, min(id) AS root FROM keys GROUP BY k),
links AS (
  SELECT DISTINCT keys.id AS a, roots.root AS b FROM keys JOIN roots USING (k) WHERE keys.id <> roots.root
  UNION
  SELECT DISTINCT roots.root, keys.id FROM keys JOIN roots USING (k) WHERE keys.id <> roots.root),
reach(node, label) AS (
  SELECT a, a FROM links
  UNION
  SELECT links.b, reach.label FROM reach JOIN links ON reach.node = links.a),
households AS (SELECT node, min(label) AS label FROM reach GROUP BY node)
SELECT node AS CustomerID, label AS HouseholdID,
       CAST(count(*) OVER (PARTITION BY label) AS BIGINT) AS HouseholdSize
FROM households
"""

ACCOUNT_INACTIVITY_GAPS = with_layers("""
SELECT AccountID, CAST(count(*) AS BIGINT) AS ActiveDays, min(Day) AS FirstActiveDay,
       max(Day) AS LastActiveDay, CAST(coalesce(max(gap), 0) AS INTEGER) AS LongestGapDays,
       CAST((SELECT max(CAST(TransactionDate AS DATE)) FROM fact) - max(Day) AS INTEGER) AS DaysSinceLast
FROM (SELECT AccountID, Day, Day - lag(Day) OVER (PARTITION BY AccountID ORDER BY Day) AS gap
      FROM (SELECT DISTINCT AccountID, CAST(TransactionDate AS DATE) AS Day FROM fact
            WHERE AccountID IS NOT NULL AND TransactionDate IS NOT NULL))
GROUP BY AccountID
""")

BRANCH_CUSTOMER_REACH = with_layers("""
SELECT Month, s.BranchID AS BranchID, CAST(count(DISTINCT a.CustomerID) AS BIGINT) AS Customers,
       CAST(count(DISTINCT CASE WHEN CityName IS NOT NULL AND BranchLocation IS NOT NULL
                                 AND upper(trim(CityName)) <> upper(replace(trim(BranchLocation), 'ß', 'ss'))
                            THEN a.CustomerID END) AS BIGINT) AS OutOfTownCustomers,
       count(DISTINCT CASE WHEN CityName IS NOT NULL AND BranchLocation IS NOT NULL
                            AND upper(trim(CityName)) <> upper(replace(trim(BranchLocation), 'ß', 'ss'))
                       THEN a.CustomerID END) / count(DISTINCT a.CustomerID) AS OutOfTownShare
FROM (SELECT DISTINCT CAST(date_trunc('month', f.TransactionDate) AS DATE) AS Month, f.BranchID, f.AccountID
      FROM fact f WHERE f.TransactionDate IS NOT NULL AND f.BranchID IS NOT NULL AND f.AccountID IS NOT NULL) s
JOIN dim_account a USING (AccountID)
LEFT JOIN dim_customer c ON c.CustomerID = a.CustomerID
LEFT JOIN dim_branch b ON b.BranchID = s.BranchID
WHERE a.CustomerID IS NOT NULL
GROUP BY Month, s.BranchID
""")

# The sound transactions: every cell converts, no other version of the id, known account and branch.
FACT_LOAD_WITH_QUARANTINE = """
WITH cells AS (
  SELECT transaction_id, account_id, try_strptime(transaction_date, '%Y-%m-%d %H:%M:%S') AS t, transaction_date,
         amount, transaction_type, branch_id FROM feed_excel_txn
  UNION ALL
  SELECT transaction_id, account_id, try_strptime(transaction_date, '%d-%m-%Y %H:%M:%S'), transaction_date,
         amount, transaction_type, branch_id FROM feed_csv_txn),
converted AS (
  SELECT CAST(transaction_id AS BIGINT) AS TransactionID, CAST(account_id AS BIGINT) AS AccountID,
         CAST(branch_id AS BIGINT) AS BranchID, t AS TransactionDate, CAST(amount AS INTEGER) AS Amount,
         transaction_type AS TransactionType
  FROM cells
  WHERE regexp_full_match(transaction_id, '[0-9]+') AND try_cast(transaction_id AS BIGINT) IS NOT NULL
    AND (account_id IS NULL OR regexp_full_match(account_id, '[0-9]+') AND try_cast(account_id AS BIGINT) IS NOT NULL)
    AND (branch_id IS NULL OR regexp_full_match(branch_id, '[0-9]+') AND try_cast(branch_id AS BIGINT) IS NOT NULL)
    AND (amount IS NULL OR regexp_full_match(amount, '[0-9]+') AND try_cast(amount AS INTEGER) IS NOT NULL)
    AND (transaction_date IS NULL OR t IS NOT NULL) AND coalesce(length(rtrim(transaction_type)) <= 50, true)
  UNION
  SELECT transaction_id, account_id, branch_id,
         CAST(date_trunc('second', transaction_date + INTERVAL 500 MILLISECOND) AS TIMESTAMP), amount, transaction_type
  FROM src_txn WHERE transaction_id IS NOT NULL AND coalesce(length(rtrim(transaction_type)) <= 50, true))
SELECT * FROM converted c
WHERE TransactionID IN (SELECT TransactionID FROM converted GROUP BY 1 HAVING count(*) = 1)
  AND (AccountID IS NULL OR EXISTS (SELECT 1 FROM src_account a WHERE a.account_id = c.AccountID))
  AND (BranchID IS NULL OR EXISTS (SELECT 1 FROM src_branch b WHERE b.branch_id = c.BranchID))
"""

# A row for every account and day.
MONTHLY_AVERAGE_BALANCES = with_layers("""
, days AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(TransactionDate)),
                                     date_trunc('month', max(TransactionDate)) + INTERVAL 1 MONTH - INTERVAL 1 DAY,
                                     INTERVAL 1 DAY)) AS DATE) AS day FROM fact),
moves AS (SELECT AccountID, CAST(TransactionDate AS DATE) AS day, sum(cr - db) AS move FROM fact_typed GROUP BY 1, 2),
ends AS (
  SELECT a.AccountID, d.day, a.Balance + coalesce(sum(m.move) OVER (PARTITION BY a.AccountID ORDER BY d.day), 0) AS balance
  FROM dim_account a CROSS JOIN days d LEFT JOIN moves m ON m.AccountID = a.AccountID AND m.day = d.day)
SELECT AccountID, CAST(date_trunc('month', day) AS DATE) AS Month, avg(balance) AS AverageBalance,
       CAST(min(balance) AS BIGINT) AS LowestBalance,
       CAST(CASE WHEN min(balance) IS NOT NULL THEN count(*) FILTER (WHERE balance < 0) END AS INTEGER) AS DaysOverdrawn
FROM ends GROUP BY 1, 2
""")

# All pairs of customers in a city.
CUSTOMER_DUPLICATE_CANDIDATES = with_layers("""
SELECT a.CustomerID, b.CustomerID AS OtherCustomerID, CAST(CASE WHEN a.n = b.n THEN 0 ELSE 1 END AS INTEGER) AS NameDistance
FROM (SELECT *, trim(CustomerName, ' ') AS n FROM dim_customer) a
JOIN (SELECT *, trim(CustomerName, ' ') AS n FROM dim_customer) b
  ON a.CustomerID < b.CustomerID AND a.CityName = b.CityName AND a.StateName IS NOT DISTINCT FROM b.StateName
WHERE a.n <> '' AND b.n <> '' AND abs(length(a.n) - length(b.n)) <= 1 AND (a.n = b.n OR len(list_filter(
  range(1, greatest(length(a.n), length(b.n)) + 1),
  lambda i: a.n[:i - 1] = b.n[:i - 1] AND (CASE WHEN length(a.n) < length(b.n) THEN a.n[i:] ELSE a.n[i + 1:] END)
       = (CASE WHEN length(b.n) < length(a.n) THEN b.n[i:] ELSE b.n[i + 1:] END))) > 0)
""")

STRUCTURING_ALERTS = with_layers("""
SELECT d.AccountID, d.Date, min(CAST(f.TransactionDate AS DATE)) AS FirstDate, CAST(count(*) AS BIGINT) AS Deposits,
       CAST(sum(f.Amount) AS BIGINT) AS TotalAmount
FROM (SELECT DISTINCT AccountID, CAST(TransactionDate AS DATE) AS Date FROM fact
      WHERE lower(rtrim(TransactionType)) = 'deposit' AND Amount < 10000000) d
JOIN fact f ON f.AccountID = d.AccountID AND CAST(f.TransactionDate AS DATE) BETWEEN d.Date - 6 AND d.Date
WHERE lower(rtrim(f.TransactionType)) = 'deposit' AND f.Amount < 10000000
GROUP BY 1, 2 HAVING sum(f.Amount) >= 10000000
""")

DOUBLE_BOOKING_CANDIDATES = with_layers("""
SELECT TransactionID, AccountID, Amount, EarlierTransactionID, SecondsApart FROM (
  SELECT *, lag(TransactionID) OVER alike AS EarlierTransactionID,
         date_diff('second', lag(TransactionDate) OVER alike, TransactionDate) AS SecondsApart
  FROM fact WHERE AccountID IS NOT NULL AND Amount IS NOT NULL AND TransactionType IS NOT NULL AND TransactionDate IS NOT NULL
  WINDOW alike AS (PARTITION BY AccountID, Amount, lower(rtrim(TransactionType)) ORDER BY TransactionDate, TransactionID))
WHERE SecondsApart <= 24 * 3600
""")

_CUSTOMER_MONTHS = """
, months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(TransactionDate)), max(TransactionDate), INTERVAL 1 MONTH)) AS DATE) AS Month
  FROM fact),
counts AS (
  SELECT a.CustomerID, CAST(date_trunc('month', f.TransactionDate) AS DATE) AS Month, count(*) AS n
  FROM fact f JOIN dim_account a ON a.AccountID = f.AccountID
  WHERE a.CustomerID IS NOT NULL AND f.TransactionDate IS NOT NULL GROUP BY 1, 2)
"""

CUSTOMER_ACTIVITY_DROP = with_layers(_CUSTOMER_MONTHS + """
SELECT CustomerID, Month, CAST(n AS BIGINT) AS TransactionCount, before / 6 AS PreviousAverage FROM (
  SELECT c.CustomerID, m.Month, coalesce(k.n, 0) AS n,
         sum(coalesce(k.n, 0)) OVER six AS before, count(*) OVER six AS earlier
  FROM (SELECT DISTINCT CustomerID FROM counts) c CROSS JOIN months m
  LEFT JOIN counts k ON k.CustomerID = c.CustomerID AND k.Month = m.Month
  WINDOW six AS (PARTITION BY c.CustomerID ORDER BY m.Month ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING))
WHERE earlier = 6 AND n < before / 12
""")

CUSTOMER_COHORT_RETENTION = with_layers(_CUSTOMER_MONTHS + """
, first AS (SELECT CustomerID, min(Month) AS CohortMonth FROM counts GROUP BY 1)
SELECT f.CohortMonth, CAST(date_diff('month', f.CohortMonth, m.Month) AS INTEGER) AS MonthsSince,
       CAST(count(*) AS BIGINT) AS CohortSize, CAST(count(k.n) AS BIGINT) AS ActiveCustomers, count(k.n) / count(*) AS Retention
FROM first f JOIN months m ON m.Month >= f.CohortMonth
LEFT JOIN counts k ON k.CustomerID = f.CustomerID AND k.Month = m.Month
GROUP BY f.CohortMonth, m.Month
""")


# Every overlap of a deposit's units with a payment's.
DEPOSIT_HOLDING_TIMES = with_layers("""
, moves AS (
  SELECT TransactionID, AccountID, Amount, TransactionDate AS t, cr > 0 AS deposit FROM fact_typed
  WHERE AccountID IS NOT NULL AND TransactionDate IS NOT NULL AND TransactionType IS NOT NULL AND Amount >= 1
  UNION ALL SELECT NULL, AccountID, abs(Balance), NULL, Balance > 0 FROM dim_account WHERE Balance <> 0),
units AS (
  SELECT *, sum(Amount) OVER (PARTITION BY AccountID, deposit ORDER BY t NULLS FIRST, TransactionID) AS upto FROM moves),
paid AS (
  SELECT d.TransactionID, least(d.upto, p.upto) - greatest(d.upto - d.Amount, p.upto - p.Amount) AS n,
         greatest(coalesce(date_diff('second', d.t, p.t), 0), 0) AS seconds
  FROM units d JOIN units p ON d.AccountID = p.AccountID AND d.deposit AND NOT p.deposit
   AND d.upto - d.Amount < p.upto AND p.upto - p.Amount < d.upto)
SELECT d.TransactionID, d.AccountID, d.Amount, CAST(coalesce(sum(n), 0) AS BIGINT) AS SpentAmount,
       sum(CAST(n AS DOUBLE) * seconds) / sum(n) / 86400 AS AverageDaysHeld
FROM units d LEFT JOIN paid USING (TransactionID)
WHERE d.deposit AND d.TransactionID IS NOT NULL GROUP BY 1, 2, 3
""")

QUERIES = {
    "account_inactivity_gaps": ACCOUNT_INACTIVITY_GAPS,
    "branch_customer_reach": BRANCH_CUSTOMER_REACH,
    "customer_household_groups": CUSTOMER_HOUSEHOLD_GROUPS,
    "feed_conflicts": FEED_CONFLICTS,
    "silver_quality_report": SILVER_QUALITY_REPORT,
    "gold_quality_report": GOLD_QUALITY_REPORT,
    "dormant_account_activity": DORMANT_ACCOUNT_ACTIVITY,
    "daily_transaction_report": DAILY_TRANSACTION_REPORT,
    "daily_totals_by_branch": DAILY_TOTALS_BY_BRANCH,
    "daily_credit_debit_totals": DAILY_CREDIT_DEBIT_TOTALS,
    "account_balances": ACCOUNT_BALANCES,
    "accounts_without_transactions": ACCOUNTS_WITHOUT_TRANSACTIONS,
    "top_accounts_by_volume": TOP_ACCOUNTS_BY_VOLUME,
    "monthly_type_summary": MONTHLY_TYPE_SUMMARY,
    "portfolio_by_account_type": PORTFOLIO_BY_ACCOUNT_TYPE,
    "branch_monthly_ranking": BRANCH_MONTHLY_RANKING,
    "state_city_totals": STATE_CITY_TOTALS,
    "customer_summary": CUSTOMER_SUMMARY,
    "monthly_account_statement": MONTHLY_ACCOUNT_STATEMENT,
    "running_account_balance": RUNNING_ACCOUNT_BALANCE,
    "customer_balance_report": CUSTOMER_BALANCE_REPORT_ALL_NAMES,
    "customer_name_search": CUSTOMER_NAME_SEARCH_ALL_NAMES,
    "table_row_counts": TABLE_ROW_COUNTS,
    "null_profile": NULL_PROFILE,
    "not_null_violations": NOT_NULL_VIOLATIONS,
    "duplicate_key_report": DUPLICATE_KEY_REPORT,
    "uppercase_violations": UPPERCASE_VIOLATIONS,
    "orphan_key_report": ORPHAN_KEY_REPORT,
    "length_limit_violations": LENGTH_LIMIT_VIOLATIONS,
    "spelling_variants_report": SPELLING_VARIANTS_REPORT,
    "feed_overlap_reconciliation": FEED_OVERLAP_RECONCILIATION,
    "primary_key_violations": PRIMARY_KEY_VIOLATIONS,
    "foreign_key_violations": FOREIGN_KEY_VIOLATIONS,
    "heavy_hitter_accounts": HEAVY_HITTER_ACCOUNTS,
    "ingest_csv_transactions": INGEST_CSV_TRANSACTIONS,
    "ingest_excel_transactions": INGEST_EXCEL_TRANSACTIONS,
    "ingest_db_transactions": INGEST_DB_TRANSACTIONS,
    "ingest_db_accounts": INGEST_DB_ACCOUNTS,
    "ingest_db_customers": INGEST_DB_CUSTOMERS,
    "ingest_db_branches": INGEST_DB_BRANCHES,
    "ingest_db_cities": INGEST_DB_CITIES,
    "ingest_db_states": INGEST_DB_STATES,
    "clean_transactions": CLEAN_TRANSACTIONS,
    "clean_accounts": CLEAN_ACCOUNTS,
    "clean_customers": CLEAN_CUSTOMERS,
    "clean_branches": CLEAN_BRANCHES,
    "clean_cities": CLEAN_CITIES,
    "clean_states": CLEAN_STATES,
    "build_dim_branch": BUILD_DIM_BRANCH,
    "build_dim_customer": BUILD_DIM_CUSTOMER,
    "build_dim_account": BUILD_DIM_ACCOUNT,
    "build_fact_transaction": BUILD_FACT_TRANSACTION,
    "bronze_refresh": BRONZE_REFRESH,
    "silver_refresh": SILVER_REFRESH,
    "gold_refresh": GOLD_REFRESH,
    "warehouse_daily_refresh": WAREHOUSE_DAILY_REFRESH,
    "stream_ingest_transactions": STREAM_INGEST_TRANSACTIONS,
    "stream_daily_totals": STREAM_DAILY_TOTALS,
    "stream_account_balances": STREAM_ACCOUNT_BALANCES,
    "stream_quality_counters": STREAM_QUALITY_COUNTERS,
    "stream_fact_merge": STREAM_FACT_MERGE,
    "fact_load_with_quarantine": FACT_LOAD_WITH_QUARANTINE,
    "monthly_average_balances": MONTHLY_AVERAGE_BALANCES,
    "customer_duplicate_candidates": CUSTOMER_DUPLICATE_CANDIDATES,
    "structuring_alerts": STRUCTURING_ALERTS,
    "double_booking_candidates": DOUBLE_BOOKING_CANDIDATES,
    "customer_activity_drop": CUSTOMER_ACTIVITY_DROP,
    "customer_cohort_retention": CUSTOMER_COHORT_RETENTION,
    "deposit_holding_times": DEPOSIT_HOLDING_TIMES,
}


def all_queries() -> dict[str, str]:
    return dict(QUERIES)
