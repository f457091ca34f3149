"""Test data builders. All orders, customers and files in the tests are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

UTC_TIMESTAMP = pa.timestamp("us", "UTC")
_ORDER_FIELDS = {
    **dict.fromkeys(
        ["order_id", "customer_id", "order_ts", "region", "product_id"], pa.string()
    ),
    "quantity": pa.int64(),
    "unit_price": pa.float64(),
    "discount_amount": pa.float64(),
    "status": pa.string(),
}
RAW_ORDERS_SCHEMA = pa.schema(
    {
        **_ORDER_FIELDS,
        "promo_code": pa.string(),
        "_source_file": pa.string(),
        "_ingestion_ts": UTC_TIMESTAMP,
        "_source_system": pa.string(),
    }
)
FIXES_SCHEMA = pa.schema(
    {
        "fix_id": pa.int64(),
        "sent_at": UTC_TIMESTAMP,
        "fix_kind": pa.string(),
        **_ORDER_FIELDS,
    }
)
ARCHIVE_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "line_no": pa.int64(),
        "landed_at": UTC_TIMESTAMP,
        "line_text": pa.string(),
    }
)


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_order(order_id: str | None, **changes) -> dict:
    """Build a valid order worth 19.00, then apply any field overrides in `changes`."""
    return {
        "order_id": order_id,
        "customer_id": "CU-1",
        "order_ts": "2025-03-10T09:00:00Z",
        "region": "Fenland",
        "product_id": "PR-1",
        "quantity": 2,
        "unit_price": 10.0,
        "discount_amount": 1.0,
        "status": "paid",
        **changes,
    }


def event(order_id: str | None, ingested_at: str = "2025-03-11", **changes) -> dict:
    """Build an order with Bronze lineage columns."""
    lineage = {
        "_source_file": f"{ingested_at[:10]}.json",
        "_ingestion_ts": parse_utc(ingested_at),
        "_source_system": "shop",
    }
    return make_order(order_id, **lineage | changes)


def make_fix(
    fix_id: int,
    order_id: str | None,
    sent_at: str = "2025-03-12",
    kind: str | None = "REPLACE",
    **changes,
) -> dict:
    fields = (
        {"order_id": order_id} if kind == "DELETE" else make_order(order_id, **changes)
    )
    return {"fix_id": fix_id, "sent_at": parse_utc(sent_at), "fix_kind": kind, **fields}


def line(order_id: str | None, without: Sequence[str] = (), **changes) -> str:
    fields = {
        name: value
        for name, value in make_order(order_id, **changes).items()
        if name not in without
    }
    return json.dumps(fields, separators=(",", ":"))


def make_archive_rows(
    files: Mapping[str, Sequence[str]], landed_at: str = "2025-07-01", step: int = 1
) -> list[dict]:
    """Build archive rows for files with the same landing time, with line numbers `step` apart."""
    return [
        {
            "file_name": name,
            "line_no": position * step,
            "landed_at": parse_utc(landed_at),
            "line_text": text,
        }
        for name, lines in files.items()
        for position, text in enumerate(lines, start=1)
    ]


def table(
    spark: SparkSession, rows: Iterable[dict], schema: pa.Schema = RAW_ORDERS_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), schema)).coalesce(2)


def write_text_files(directory: Path, files: Mapping[str, Sequence[str]]) -> None:
    """Write newline-delimited text files to simulate an upstream producer."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (directory / name).write_text(
            "".join(f"{text}\n" for text in lines), encoding="utf-8"
        )
