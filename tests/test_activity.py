"""Sessions, lapses and abandoned carts: whole tables against reference SQL, and late rows over many micro-batches."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from marketlens.streaming import activity

from .conftest import assert_same_rows, duck, tables_dir

CASES = {
    "user_sessions": (activity.run_streaming_user_sessions, activity.USER_SESSIONS_SQL),
    "lapsed_customers": (activity.run_streaming_lapsed_customers, activity.LAPSED_CUSTOMERS_SQL),
    "abandoned_carts": (activity.run_streaming_abandoned_carts, activity.ABANDONED_CARTS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    run, sql = CASES[name]
    tdir = tables_dir(folder)
    assert assert_same_rows(run(spark, tdir), duck(tdir), sql) > 0


def write_events(folder: str, index: int, rows: list[tuple]) -> None:
    os.makedirs(folder, exist_ok=True)
    kinds = {"event_id": pa.int64(), "ts": pa.timestamp("us"), "user_id": pa.int64(), "event_type": pa.string()}
    columns = {name: pa.array([r[i] for r in rows], kind) for i, (name, kind) in enumerate(kinds.items())}
    pq.write_table(pa.table(columns), os.path.join(folder, f"part-{index:03d}.parquet"))


def sale(number: int, customer: str | None, sold: str | None, received: str | None) -> tuple:
    return (f"F{number}", customer, "P1", sold, "$1.00", "1", received)
