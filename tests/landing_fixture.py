"""Builders for small landed tables written by the tests themselves."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

YELLOW_SCHEMA = pa.schema(
    [
        ("VendorID", pa.int64()),
        ("tpep_pickup_datetime", pa.timestamp("us")),
        ("tpep_dropoff_datetime", pa.timestamp("us")),
        ("passenger_count", pa.int64()),
        ("trip_distance", pa.float64()),
        ("PULocationID", pa.int64()),
        ("DOLocationID", pa.int64()),
        ("payment_type", pa.int64()),
        ("fare_amount", pa.float64()),
        ("tip_amount", pa.float64()),
        ("tolls_amount", pa.float64()),
        ("total_amount", pa.float64()),
        ("file_name", pa.string()),
    ]
)

GREEN_SCHEMA = pa.schema(
    [
        ("vendorid", pa.int64()),
        ("lpep_pickup_datetime", pa.string()),
        ("lpep_dropoff_datetime", pa.string()),
        ("pu_location_id", pa.int64()),
        ("do_location_id", pa.int64()),
        ("passenger_count", pa.float64()),
        ("trip_distance", pa.float64()),
        ("fare_amount", pa.string()),
        ("tip_amount", pa.float64()),
        ("tolls_amount", pa.float64()),
        ("total_amount", pa.float64()),
        ("payment_type", pa.float64()),
        ("file_name", pa.string()),
    ]
)


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def write_landing(folder: Path, yellow: list[tuple], green: list[tuple], labels: list[tuple[int, str]],
                  deliveries: list[tuple[str, str, str, str, bool]] | None = None) -> Path:
    """Write landed trip tables, a manifest and a payment lookup into ``folder``."""
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist([dict(zip(YELLOW_SCHEMA.names, r)) for r in yellow], YELLOW_SCHEMA),
                   folder / "yellow_tripdata.parquet")
    pq.write_table(pa.Table.from_pylist([dict(zip(GREEN_SCHEMA.names, r)) for r in green], GREEN_SCHEMA),
                   folder / "green_tripdata.parquet")
    if deliveries is None:
        names = sorted({r[-1] for r in yellow} | {r[-1] for r in green})
        deliveries = [(n, n.split("_")[0], n[-15:-8], "2024-08-01 00:00:00", True) for n in names]
    manifest = pa.table(
        {
            "file_name": [d[0] for d in deliveries],
            "taxi_type": [d[1] for d in deliveries],
            "file_month": [d[2] for d in deliveries],
            "landed_at": pa.array([ts(d[3]) for d in deliveries], pa.timestamp("us")),
            "size_bytes": pa.array([1000] * len(deliveries), pa.int64()),
            "checksum_ok": [d[4] for d in deliveries],
        }
    )
    pq.write_table(manifest, folder / "landing_files.parquet")
    lookup = pa.table({"payment_type_id": pa.array([i for i, _ in labels], pa.int64()),
                       "payment_type_name": [n for _, n in labels]})
    pq.write_table(lookup, folder / "payment_types.parquet")
    return folder
