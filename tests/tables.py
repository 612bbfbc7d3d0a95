"""Helpers for writing small source tables in tests."""

import json
from collections.abc import Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyard.sources.schemas import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "struct<lon:double,lat:double>": pa.struct(
        {"lon": pa.float64(), "lat": pa.float64()}
    ),
}


def at(iso_timestamp: str) -> datetime:
    return datetime.fromisoformat(iso_timestamp)


def make_click_row(
    event_id: int,
    event_time: str | None,
    event: str | None,
    session: str | None = "s",
    received: str | None = None,
    **payload_fields: object,
) -> tuple:
    """Build a click log row for user 1. ``received`` defaults to ``event_time``."""
    payload = json.dumps({"event": event, **payload_fields})
    return (
        event_id,
        session,
        1,
        event_time and at(event_time),
        payload,
        at(received or event_time),
    )


def write_file(path: Path, table_name: str, rows: Sequence[Sequence]) -> None:
    """Write rows to a single Parquet file. Values must follow the table schema's column order."""
    columns = [column.split(" ") for column in SCHEMAS[table_name].split(", ")]
    schema = pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns})
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_source(source_dir: Path, **tables: Sequence[Sequence]) -> str:
    """Write all source tables to ``source_dir`` and return its path. Omitted tables are empty."""
    assert tables.keys() <= SCHEMAS.keys()
    for table_name in SCHEMAS:
        write_file(
            source_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(source_dir)
