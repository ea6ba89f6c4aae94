"""Table descriptions for the three warehouse layers.

Every table is described once, as data: columns with Spark types, text length
limits and NOT NULL rules, its key, upper-case columns and foreign keys. The
landing, cleansing, star-schema and quality code is generic and driven by these
descriptions, so adding a column means editing one line here.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import StructField, StructType, _parse_datatype_string

BRONZE = "bronze"
SILVER = "silver"
GOLD = "gold"


@dataclass(frozen=True)
class Column:
    name: str
    type: str
    max_len: int | None = None
    not_null: bool = False


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class Table:
    name: str
    layer: str
    columns: tuple[Column, ...]
    key: str | None = None
    upper: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    renamed_from: dict[str, str] = field(default_factory=dict)

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name} has no column {name}")

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(c.name, _parse_datatype_string(c.type), True) for c in self.columns]
        )

    @property
    def ddl(self) -> str:
        return ", ".join(f"{c.name} {c.type}" for c in self.columns)


def _cols(*specs: tuple) -> tuple[Column, ...]:
    return tuple(Column(*s) for s in specs)


TS = "timestamp_ntz"

# Bronze: typed copies of the sources, NOT NULL and VARCHAR(n) limits of the warehouse DDL.
_TXN_BRONZE = _cols(
    ("transaction_id", "bigint", None, True),
    ("account_id", "bigint"),
    ("transaction_date", TS),
    ("amount", "int"),
    ("transaction_type", "string", 50),
    ("branch_id", "bigint"),
)

TRANSACTION_EXCEL_RAW = Table("transaction_excel_raw", BRONZE, _TXN_BRONZE)
TRANSACTION_CSV_RAW = Table("transaction_csv_raw", BRONZE, _TXN_BRONZE)
TRANSACTION_DB_RAW = Table("transaction_db_raw", BRONZE, _TXN_BRONZE)
ACCOUNT_DB_RAW = Table(
    "account_db_raw",
    BRONZE,
    _cols(
        ("account_id", "bigint", None, True),
        ("customer_id", "bigint"),
        ("account_type", "string", 10),
        ("balance", "int"),
        ("date_opened", TS),
        ("status", "string", 10),
    ),
)
CUSTOMER_DB_RAW = Table(
    "customer_db_raw",
    BRONZE,
    _cols(
        ("customer_id", "bigint", None, True),
        ("customer_name", "string", 50),
        ("address", "string"),
        ("city_id", "bigint"),
        ("age", "string", 3),
        ("gender", "string", 10),
        ("email", "string", 50),
    ),
)
BRANCH_DB_RAW = Table(
    "branch_db_raw",
    BRONZE,
    _cols(
        ("branch_id", "bigint", None, True),
        ("branch_name", "string", 50),
        ("branch_location", "string", 50),
    ),
)
CITY_DB_RAW = Table(
    "city_db_raw",
    BRONZE,
    _cols(
        ("city_id", "bigint", None, True),
        ("city_name", "string", 50),
        ("state_id", "bigint", None, True),
    ),
)
STATE_DB_RAW = Table(
    "state_db_raw",
    BRONZE,
    _cols(("state_id", "bigint", None, True), ("state_name", "string", 50)),
)

BRONZE_TABLES = (
    TRANSACTION_EXCEL_RAW,
    TRANSACTION_CSV_RAW,
    TRANSACTION_DB_RAW,
    ACCOUNT_DB_RAW,
    CUSTOMER_DB_RAW,
    BRANCH_DB_RAW,
    CITY_DB_RAW,
    STATE_DB_RAW,
)


def _silver(name: str, bronze: Table, renames: dict[str, str], key: str, upper=()) -> Table:
    cols = tuple(
        Column(renames[c.name], c.type, c.max_len, c.not_null) for c in bronze.columns
    )
    return Table(name, SILVER, cols, key=key, upper=tuple(upper),
                 renamed_from={v: k for k, v in renames.items()})


# Silver: bronze column names in PascalCase; values unchanged except upper-cased names.
TRANSACTION_CLEAN = _silver(
    "TransactionClean",
    TRANSACTION_DB_RAW,
    {
        "transaction_id": "TransactionID",
        "account_id": "AccountID",
        "transaction_date": "TransactionDate",
        "amount": "Amount",
        "transaction_type": "TransactionType",
        "branch_id": "BranchID",
    },
    key="TransactionID",
)
ACCOUNT_CLEAN = _silver(
    "AccountClean",
    ACCOUNT_DB_RAW,
    {
        "account_id": "AccountID",
        "customer_id": "CustomerID",
        "account_type": "AccountType",
        "balance": "Balance",
        "date_opened": "DateOpened",
        "status": "Status",
    },
    key="AccountID",
)
CUSTOMER_CLEAN = _silver(
    "CustomerClean",
    CUSTOMER_DB_RAW,
    {
        "customer_id": "CustomerID",
        "customer_name": "CustomerName",
        "address": "Address",
        "city_id": "CityID",
        "age": "Age",
        "gender": "Gender",
        "email": "Email",
    },
    key="CustomerID",
    upper=("CustomerName", "Address", "Gender"),
)
BRANCH_CLEAN = _silver(
    "BranchClean",
    BRANCH_DB_RAW,
    {"branch_id": "BranchID", "branch_name": "BranchName", "branch_location": "BranchLocation"},
    key="BranchID",
)
CITY_CLEAN = _silver(
    "CityClean",
    CITY_DB_RAW,
    {"city_id": "CityID", "city_name": "CityName", "state_id": "StateID"},
    key="CityID",
    upper=("CityName",),
)
STATE_CLEAN = _silver(
    "StateClean",
    STATE_DB_RAW,
    {"state_id": "StateID", "state_name": "StateName"},
    key="StateID",
    upper=("StateName",),
)

SILVER_TABLES = (
    TRANSACTION_CLEAN,
    ACCOUNT_CLEAN,
    CUSTOMER_CLEAN,
    BRANCH_CLEAN,
    CITY_CLEAN,
    STATE_CLEAN,
)

# Which bronze tables feed each silver table.
SILVER_INPUTS = {
    "TransactionClean": ("transaction_excel_raw", "transaction_csv_raw", "transaction_db_raw"),
    "AccountClean": ("account_db_raw",),
    "CustomerClean": ("customer_db_raw",),
    "BranchClean": ("branch_db_raw",),
    "CityClean": ("city_db_raw",),
    "StateClean": ("state_db_raw",),
}

# Gold star schema: natural keys, primary and foreign keys checked before publishing.
DIM_BRANCH = Table(
    "DimBranch",
    GOLD,
    _cols(("BranchID", "bigint", None, True), ("BranchName", "string", 50),
          ("BranchLocation", "string", 50)),
    key="BranchID",
)
DIM_CUSTOMER = Table(
    "DimCustomer",
    GOLD,
    _cols(
        ("CustomerID", "bigint", None, True),
        ("CustomerName", "string", 50),
        ("Address", "string"),
        ("CityName", "string", 50),
        ("StateName", "string", 50),
        ("Age", "string", 3),
        ("Gender", "string", 10),
        ("Email", "string", 50),
    ),
    key="CustomerID",
    upper=("CustomerName", "Address", "CityName", "StateName", "Gender"),
)
DIM_ACCOUNT = Table(
    "DimAccount",
    GOLD,
    _cols(
        ("AccountID", "bigint", None, True),
        ("CustomerID", "bigint"),
        ("AccountType", "string", 10),
        ("Balance", "int"),
        ("DateOpened", TS),
        ("Status", "string", 10),
    ),
    key="AccountID",
    foreign_keys=(ForeignKey("CustomerID", "DimCustomer", "CustomerID"),),
)
FACT_TRANSACTION = Table(
    "FactTransaction",
    GOLD,
    _cols(
        ("TransactionID", "bigint", None, True),
        ("AccountID", "bigint"),
        ("BranchID", "bigint"),
        ("TransactionDate", TS),
        ("Amount", "int"),
        ("TransactionType", "string", 50),
    ),
    key="TransactionID",
    foreign_keys=(
        ForeignKey("AccountID", "DimAccount", "AccountID"),
        ForeignKey("BranchID", "DimBranch", "BranchID"),
    ),
)

GOLD_TABLES = (DIM_BRANCH, DIM_CUSTOMER, DIM_ACCOUNT, FACT_TRANSACTION)

ALL_TABLES = {t.name: t for t in BRONZE_TABLES + SILVER_TABLES + GOLD_TABLES}


def table(name: str) -> Table:
    return ALL_TABLES[name]
