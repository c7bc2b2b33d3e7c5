"""Table folders and a DuckDB comparison, shared by the tests."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = [
    "temperature_readings",
    "precipitation_readings",
    "precipitation_journal",
    "weather_stations",
    "region_members",
    "station_changes",
    "reading_lines",
    "forecast_targets",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v, digits: int = 8):
    """A comparable form of a value: floats rounded to ``digits`` significant digits."""
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (1, float(f"{v:.{digits}g}"))
    if v is None:
        return (0, "")
    return (2, str(v))


def assert_same_rows(spark_rows, duck_rows, rel: float = 1e-9):
    """Compare two multisets of rows column by column; floats within ``rel`` relative tolerance."""
    a = sorted((tuple(r) for r in spark_rows), key=lambda r: tuple(_norm(x) for x in r))
    b = sorted((tuple(r) for r in duck_rows), key=lambda r: tuple(_norm(x) for x in r))
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb), f"column counts differ: {ra} vs {rb}"
        for x, y in zip(ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None, f"null mismatch: {ra} vs {rb}"
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-9), f"{ra} != {rb}"
            else:
                assert x == y, f"{ra} != {rb}"
