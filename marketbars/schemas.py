"""Declared columns, constraints and layout of every table. No schema is ever inferred."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field


@dataclass(frozen=True)
class TableSpec:
    """Schema, constraints and storage layout of a table.

    Attributes:
        name: Name of the table and of its directory.
        columns: Spark type of each column, in order.
        bookkeeping: Additional stored metadata columns that the jobs maintain for internal use.
        required: Non-nullable columns.
        unique: Unique keys, each a tuple of column names.
        foreign_keys: Referenced table per foreign key column; the column name is the same in both.
        max_lengths: Maximum string length per column, in code points.
        partition: Date column that the table is partitioned by.
        sort_by: Sort order within each file, which lets Parquet skip row groups.
        file_format: Spark data source that reads and writes the files.
        options: Options passed to the data source.
    """

    name: str
    columns: Mapping[str, str]
    bookkeeping: Mapping[str, str] = field(default_factory=dict)
    required: tuple[str, ...] = ()
    unique: tuple[tuple[str, ...], ...] = ()
    foreign_keys: Mapping[str, str] = field(default_factory=dict)
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    partition: str | None = None
    sort_by: tuple[str, ...] = ()
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def stored_columns(self) -> dict[str, str]:
        return {**self.columns, **self.bookkeeping}

    @property
    def partition_columns(self) -> tuple[str, ...]:
        return (self.partition,) if self.partition else ()

    @property
    def id_column(self) -> str:
        """The first column of the first unique key."""
        return self.unique[0][0]

    def to_json(self) -> str:
        return json.dumps(asdict(self), indent=2)

    @classmethod
    def from_json(cls, text: str) -> TableSpec:
        def to_tuples(value: object) -> object:
            return tuple(map(to_tuples, value)) if isinstance(value, list) else value

        return cls(
            **{name: to_tuples(value) for name, value in json.loads(text).items()}
        )


def ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column name to Spark type."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


MONEY_TYPE = "decimal(10,2)"

PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")
MEASURES = (*PRICE_COLUMNS, "volume", "price_change", "daily_range")
MONEY_MEASURES = tuple(name for name in MEASURES if name != "volume")
RAW_TEXT_COLUMNS = ("open_text", "high_text", "low_text", "close_text", "volume_text")
COMPANY_ATTRIBUTES = (
    "company_name",
    "sector",
    "industry",
    "exchange",
    "country",
    "currency",
)
FACT_KEY = ("date_id", "company_id")

_DOUBLE_MEASURES = {
    name: "bigint" if name == "volume" else "double" for name in MEASURES
}
_STORED_MEASURES = {
    name: "bigint" if name == "volume" else MONEY_TYPE for name in MEASURES
}
_ENTRY_TEXT_COLUMNS = dict.fromkeys(("date_text", *RAW_TEXT_COLUMNS), "string")
_ATTRIBUTE_COLUMNS = dict.fromkeys(COMPANY_ATTRIBUTES, "string")
_RESPONSE_COLUMNS = {
    "response_id": "bigint",
    "run_date": "date",
    "symbol": "string",
    "fetched_at": "timestamp_ntz",
    "body": "string",
}

# Input tables from the feed and the dashboard.

PRICE_RESPONSES = TableSpec("price_responses", _RESPONSE_COLUMNS)
COMPANY_RESPONSES = TableSpec("company_responses", _RESPONSE_COLUMNS)
RAW_FILES = TableSpec(
    "raw_files", {"path": "string", "modified_at": "timestamp_ntz", "body": "string"}
)
RAW_BARS = TableSpec(
    "raw_bars",
    {
        "entry_id": "bigint",
        "run_date": "date",
        "symbol": "string",
        "fetched_at": "timestamp_ntz",
        **_ENTRY_TEXT_COLUMNS,
    },
)
STAGED_BARS = TableSpec(
    "staged_bars",
    {"run_date": "date", "symbol": "string", "sale_date": "date", **_DOUBLE_MEASURES},
)
PENDING_FACTS = TableSpec(
    "pending_facts",
    {
        **dict.fromkeys(("pending_id", "batch_id", *FACT_KEY), "bigint"),
        **_DOUBLE_MEASURES,
    },
)
SYMBOL_SELECTIONS = TableSpec(
    "symbol_selections", {"selection_id": "bigint", "symbols": "array<string>"}
)

# The raw and processed zones, between the feed and the star schema.

RAW_ZONE = TableSpec(
    "raw",
    {"run_date": "date", "symbol": "string", **RAW_FILES.columns},
    partition="run_date",
    sort_by=("symbol",),
)
PROCESSED_ZONE = TableSpec(
    "processed",
    STAGED_BARS.columns,
    partition="run_date",
    file_format="csv",
    options={
        "header": "true",
        "enforceSchema": "false",
        "mode": "FAILFAST",
        "dateFormat": "yyyy-MM-dd",
        "escape": '"',
        # Column pruning would hide malformed rows with too few or too many fields.
        "columnPruning": "false",
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
)

# The star schema.

_CALENDAR_COLUMNS = {
    "date_id": "bigint",
    "date": "date",
    "year": "int",
    "month": "int",
    "month_name": "string",
    "quarter": "int",
    "quarter_name": "string",
    "day_of_week": "int",
    "day_of_week_name": "string",
    "is_weekend": "boolean",
}
DIM_DATE = TableSpec(
    "dim_date",
    _CALENDAR_COLUMNS,
    required=tuple(_CALENDAR_COLUMNS),
    unique=(("date_id",), ("date",)),
    max_lengths={"month_name": 20, "quarter_name": 20, "day_of_week_name": 20},
)
DIM_COMPANY = TableSpec(
    "dim_company",
    {"company_id": "bigint", "symbol": "string", **_ATTRIBUTE_COLUMNS},
    required=("company_id", "symbol"),
    unique=(("company_id",), ("symbol",)),
    max_lengths={
        "symbol": 10,
        "company_name": 200,
        "sector": 100,
        "industry": 100,
        "exchange": 50,
        "country": 50,
        "currency": 10,
    },
)
FACTS = TableSpec(
    "fact_stock_prices",
    {
        **dict.fromkeys(("price_id", *FACT_KEY), "bigint"),
        **_STORED_MEASURES,
        "loaded_at": "timestamp_ntz",
    },
    # `source` identifies the run, batch or file that supplied a fact's values. A warehouse may be
    # partitioned at a granularity other than monthly.
    bookkeeping={"source": "string", "trade_month": "date"},
    required=("price_id", *FACT_KEY),
    unique=(("price_id",), FACT_KEY),
    foreign_keys={"date_id": DIM_DATE.name, "company_id": DIM_COMPANY.name},
    partition="trade_month",
    sort_by=("company_id", "date_id"),
)

# A copy of the star schema with no constraints enforced. `row_id` is the row's ordinal position.

UNCHECKED_DATES = TableSpec("unchecked_dates", {"row_id": "bigint", **DIM_DATE.columns})
UNCHECKED_COMPANIES = TableSpec(
    "unchecked_companies", {"row_id": "bigint", **DIM_COMPANY.columns}
)
UNCHECKED_FACTS = TableSpec("unchecked_facts", {"row_id": "bigint", **FACTS.columns})

# Rejected records and their rejection reasons.

REJECTED_RESPONSES = TableSpec(
    "rejected_responses",
    {
        "response_id": "bigint",
        "run_date": "date",
        "symbol": "string",
        "status": "string",
        "top_keys": "array<string>",
    },
    partition="run_date",
)
REJECTED_ENTRIES = TableSpec(
    "rejected_entries",
    {"run_date": "date", "path": "string", **_ENTRY_TEXT_COLUMNS, "reason": "string"},
    partition="run_date",
)
QUARANTINED_BARS = TableSpec(
    "quarantined_bars", {**RAW_BARS.columns, "reason": "string"}
)
REJECTED_COMPANIES = TableSpec(
    "rejected_companies",
    {
        "response_id": "bigint",
        "run_date": "date",
        "requested_symbol": "string",
        "reason": "string",
        "violations": "array<string>",
    },
)
REJECTED_FACTS = TableSpec(
    "refused_facts",
    {
        "pending_id": "bigint",
        "batch_id": "bigint",
        "column_name": "string",
        "violation": "string",
    },
)
OVERSIZED_BARS = TableSpec("oversized_bars", STAGED_BARS.columns)
