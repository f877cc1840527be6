"""Builders for small test tables. All coins, prices and responses in the tests are synthetic."""

import json
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coinassay import schemas
from coinassay.functions.tiers import STABLECOIN

START_TIME = datetime(2026, 4, 1)
AS_OF_TIME = datetime(2026, 4, 15)


def at_hour(hours: float) -> datetime:
    """Return the timestamp the given number of hours after `START_TIME`."""
    return START_TIME + timedelta(hours=hours)


def coin(coin_id: str, **changes) -> dict:
    row = {"coin_id": coin_id, "symbol": coin_id.upper(), "name": coin_id.title()}
    return (
        row
        | {
            "image_url": None,
            "first_seen_at": START_TIME,
            "last_updated_at": START_TIME,
        }
        | changes
    )


def make_snapshot(coin_id: str, hour: int, price: float = 10.0, **changes) -> dict:
    row = {"coin_id": coin_id, "snapshot_timestamp": at_hour(hour), "price_usd": price}
    return (
        row
        | {"market_cap": 100.0, "volume_24h": 10.0, "market_cap_rank": 300}
        | changes
    )


def make_hourly_snapshots(
    coin_id: str, prices: Iterable[float], first_hour: int = 0, **changes
) -> list[dict]:
    """Build one snapshot per price at hourly intervals, starting at `first_hour`."""
    return [
        make_snapshot(coin_id, hour, price, **changes)
        for hour, price in enumerate(prices, first_hour)
    ]


def label(coin_id: str, tier: str = STABLECOIN, **changes) -> dict:
    return {
        "coin_id": coin_id,
        "tier": tier,
        "classification_source": "by hand",
    } | changes


def make_listing_item(
    coin_id: str | None, price: float | None = 10.0, **changes
) -> dict:
    """Build one item of a provider's listing response."""
    row = {"id": coin_id, "symbol": "sym", "name": "Name", "image": None}
    return (
        row
        | {"current_price": price, "market_cap": 100.0, "total_volume": 10.0}
        | changes
    )


def make_record(
    ingest_seq: int, hours: float, coin_id: str | None, price=10.0, **changes
) -> dict:
    return {"ingest_seq": ingest_seq, "fetched_at": at_hour(hours)} | make_listing_item(
        coin_id, price, **changes
    )


def make_payload(
    payload_id: int, body: list | str | None, hours: float = 0, **changes
) -> dict:
    """Build a response row as the only attempt of its own run, unless overridden by `changes`."""
    body_text = json.dumps(body) if isinstance(body, list) else body
    row = {
        "payload_id": payload_id,
        "run_id": payload_id,
        "attempt": 1,
        "fetched_at": at_hour(hours),
    }
    return row | {"http_status": 200, "body": body_text} | changes


def run(run_id: int, hours: float, status: str = "success", **changes) -> dict:
    row = {"run_id": run_id, "run_at": at_hour(hours), "status": status}
    return row | {"rows_inserted": 0, "duration_seconds": 1.0} | changes


def make_arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(schema: StructType, rows: Iterable[dict]) -> DataFrame:
    return SparkSession.active().createDataFrame(make_arrow_table(schema, rows), schema)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all store and input tables to `folder` as Parquet; omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in (schemas.STORE_TABLES | schemas.INPUT_TABLES).items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(map(tuple, rows), key=lambda row: [(v is not None, v) for v in row])


def collect_by_coin(df: DataFrame, column: str) -> dict:
    return dict(collect_sorted_tuples(df, "coin_id", column))
