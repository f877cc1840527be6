"""Schema definitions for the feed and the store. Timestamps are UTC, stored as TIMESTAMP_NTZ."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TIMESTAMP_NTZ = TimestampNTZType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema from the given columns, preserving their order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_PROVIDER_FIELDS = {
    "id": STRING,
    "symbol": STRING,
    "name": STRING,
    "image": STRING,
    "current_price": DOUBLE,
    "market_cap": DOUBLE,
    "total_volume": DOUBLE,
    "price_change_percentage_24h": DOUBLE,
    "circulating_supply": DOUBLE,
    "market_cap_rank": INT,
}
_RESPONSE_FIELDS = {
    "payload_id": LONG,
    "run_id": LONG,
    "attempt": INT,
    "fetched_at": TIMESTAMP_NTZ,
    "http_status": INT,
    "body": STRING,
}

LISTING_RECORD = build_schema(**_PROVIDER_FIELDS)
FEED_RECORDS = build_schema(
    ingest_seq=LONG, fetched_at=TIMESTAMP_NTZ, **_PROVIDER_FIELDS
)
FEED_PAYLOADS = build_schema(**_RESPONSE_FIELDS)
REGULATED_COINS = build_schema(coin_id=STRING)

COINS = build_schema(
    coin_id=STRING,
    symbol=STRING,
    name=STRING,
    image_url=STRING,
    first_seen_at=TIMESTAMP_NTZ,
    last_updated_at=TIMESTAMP_NTZ,
)
SNAPSHOTS = build_schema(
    coin_id=STRING,
    snapshot_timestamp=TIMESTAMP_NTZ,
    price_usd=DOUBLE,
    market_cap=DOUBLE,
    volume_24h=DOUBLE,
    price_change_pct_24h=DOUBLE,
    circulating_supply=DOUBLE,
    market_cap_rank=INT,
)
LABELS = build_schema(
    coin_id=STRING,
    tier=STRING,
    classification_source=STRING,
    classified_at=TIMESTAMP_NTZ,
    notes=STRING,
)
RUN_LOG = build_schema(
    run_id=LONG,
    run_at=TIMESTAMP_NTZ,
    status=STRING,
    rows_inserted=LONG,
    duration_seconds=DOUBLE,
    error_message=STRING,
)

LOADED_PAYLOADS = build_schema(payload_id=LONG)
REJECTED_PAYLOADS = build_schema(**_RESPONSE_FIELDS, verdict=STRING)
# Dropped records are traced by ingest_seq if they arrived pre-parsed, else by (payload_id, position).
DROPPED_RECORDS = build_schema(
    ingest_seq=LONG,
    payload_id=LONG,
    position=INT,
    fetched_at=TIMESTAMP_NTZ,
    **_PROVIDER_FIELDS,
    reason=STRING
)

STORE_TABLES = {
    "coins": COINS,
    "price_snapshots": SNAPSHOTS,
    "coin_classifications": LABELS,
    "run_log": RUN_LOG,
}
INPUT_TABLES = {
    "feed_records": FEED_RECORDS,
    "feed_payloads": FEED_PAYLOADS,
    "regulated_coins": REGULATED_COINS,
}

SNAPSHOT_KEY = ["coin_id", "snapshot_timestamp"]
SNAPSHOT_VALUE_COLS = [name for name in SNAPSHOTS.names if name not in SNAPSHOT_KEY]
IDENTITY_COLS = ["symbol", "name", "image_url"]
# Partition column of the store's snapshot table. Operators use it when it is present.
SNAPSHOT_DATE_COL = "snapshot_date"

SUCCESS = "success"
FAILED = "failed"
