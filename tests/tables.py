"""Write small, hand-built input tables to a fresh folder.

Every row below is made up for the tests.  Unlisted columns are NULL and
unlisted tables are empty, so each test states only the values it is about.
"""

from __future__ import annotations

import tempfile
from datetime import datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import types as T

from cancellens.schemas import INPUT_SCHEMAS


def _arrow_type(t: T.DataType) -> pa.DataType:
    if isinstance(t, T.LongType):
        return pa.int64()
    if isinstance(t, T.IntegerType):
        return pa.int32()
    if isinstance(t, T.DecimalType):
        return pa.decimal128(t.precision, t.scale)
    if isinstance(t, T.TimestampNTZType):
        return pa.timestamp("us")
    if isinstance(t, T.TimestampType):
        return pa.timestamp("us", tz="UTC")
    return pa.string()


def write_tables(spark, tables: dict[str, list[dict]], folder: str | None = None, no_files: tuple[str, ...] = ()) -> str:
    """Write every input table (empty unless given) as one Parquet file each.

    Tables named in ``no_files`` become empty folders instead.
    """
    import os

    folder = folder or tempfile.mkdtemp(prefix="cancellens-case-")
    os.makedirs(folder, exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        if name in no_files:
            os.makedirs(f"{folder}/{name}.parquet")
            continue
        rows = tables.get(name, [])
        arrow_schema = pa.schema([(f.name, _arrow_type(f.dataType)) for f in schema.fields])
        columns = {f.name: [r.get(f.name) for r in rows] for f in schema.fields}
        pq.write_table(pa.table(columns, schema=arrow_schema), f"{folder}/{name}.parquet")
    return folder


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def money(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.01"))


def snapshot(order_number, folder=("2026", "03", "01"), status="Canceled", updated="2026-03-01 10:00:00",
             placed="2026-03-01 09:00:00", initial="Web", final="Web", **extra) -> dict:
    """One order-feed snapshot with sensible defaults."""
    row = {
        "order_number": order_number,
        "customer_id": 1,
        "placed_ts": ts(placed) if placed else None,
        "updated_ts": ts(updated) if updated else None,
        "order_status": status,
        "product_hash": "h-own",
        "type": "ORDER",
        "order_currency": "USD",
        "total_amount": money(10),
        "order_initial_source": initial,
        "order_final_source": final,
        "partition_0": folder[0],
        "partition_1": folder[1],
        "partition_2": folder[2],
    }
    row.update(extra)
    return row


def fee_row(order_number, fee, insurance=0, folder=("2026", "03", "01"), updated="2026-03-01 10:00:00",
            placed="2026-03-01 09:00:00", initial="Web", final="Web") -> dict:
    return {
        "order_number": order_number,
        "retail_delivery_fee": money(fee) if fee is not None else None,
        "shipping_insurance_amount": money(insurance) if insurance is not None else None,
        "placed_ts": ts(placed) if placed else None,
        "updated_ts": ts(updated) if updated else None,
        "order_initial_source": initial,
        "order_final_source": final,
        "partition_0": folder[0],
        "partition_1": folder[1],
        "partition_2": folder[2],
    }
