"""Streaming jobs: arrival-ordered files, late rows, restart from the checkpoint, idle rerun."""

import datetime
import decimal
import os
import tempfile

import duckdb
import pytest

from bizlens import jobs
from bizlens.plans import sales
from bizlens.streaming import orders as order_stream
from bizlens.streaming import tickets as ticket_stream
from bizlens.streaming.common import fold_into_totals, latest_totals
from bizlens.sources.tables import SCHEMAS
from tests.conftest import assert_same, data_dir


def _land(src_base: str, dst_base: str, table: str, order_col: str, parts: range, chunks: int = 4) -> None:
    """Copy chunks of a table, in ``order_col`` order, into a landing folder as separate files."""
    src = os.path.join(src_base, f"{table}.parquet")
    dst = os.path.join(dst_base, f"{table}.parquet")
    os.makedirs(dst, exist_ok=True)
    con = duckdb.connect()
    for k in parts:
        out = os.path.join(dst, f"part-{k:03d}.parquet")
        con.execute(
            f"COPY (SELECT * EXCLUDE (_q) FROM (SELECT *, ntile({chunks}) OVER (ORDER BY {order_col}) AS _q "
            f"FROM read_parquet('{src}')) WHERE _q = {k + 1}) TO '{out}' (FORMAT parquet)"
        )


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_order_revenue_stream_late_rows_and_restart(spark, scale):
    src = data_dir(scale)
    landing = tempfile.mkdtemp(prefix="bizlens-landing-")
    out = tempfile.mkdtemp(prefix="bizlens-stream-")
    # Orders arrive by update time, lines by load time; the second half arrives after a stop.
    _land(src, landing, "shop_orders", "updated_at, order_id", range(0, 2))
    _land(src, landing, "order_lines", "loaded_at, line_id", range(0, 2))
    first = jobs.order_revenue_stream(spark, landing, out)
    assert_same(first, sales.MONTHLY_REVENUE_SQL, landing, ordered=True)
    _land(src, landing, "shop_orders", "updated_at, order_id", range(2, 4))
    _land(src, landing, "order_lines", "loaded_at, line_id", range(2, 4))
    final = jobs.order_revenue_stream(spark, landing, out)
    assert_same(final, sales.MONTHLY_REVENUE_SQL, src, ordered=True)
    again = jobs.order_revenue_stream(spark, landing, out)
    assert again.collect() == final.collect()


def test_one_file_per_micro_batch(spark):
    """Many small epochs fold into the same totals as one large one."""
    src = data_dir("sf0.01")
    landing = tempfile.mkdtemp(prefix="bizlens-landing-")
    out = tempfile.mkdtemp(prefix="bizlens-stream-")
    _land(src, landing, "shop_orders", "updated_at, order_id", range(0, 6), chunks=6)
    _land(src, landing, "order_lines", "loaded_at, line_id", range(0, 6), chunks=6)
    final = jobs.order_revenue_stream(spark, landing, out, max_files_per_trigger=1)
    assert_same(final, sales.MONTHLY_REVENUE_SQL, src, ordered=True)
    epochs = [d for d in os.listdir(os.path.join(out, "totals")) if d.startswith("epoch-")]
    assert len(epochs) >= 6


def test_stream_reads_a_single_table_file(spark):
    """A table given as one Parquet file streams through a glob rooted at its folder."""
    src = data_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="bizlens-stream-")
    assert_same(jobs.order_revenue_stream(spark, src, out), sales.MONTHLY_REVENUE_SQL, src, ordered=True)


def test_old_epochs_of_a_run_go(spark, tmp_path):
    """Each epoch holds all totals so far; a replayed one changes nothing."""
    merge = lambda prev, batch: batch if prev is None else prev.unionByName(batch)
    apply = fold_into_totals(str(tmp_path), merge, keep=2)
    for epoch in (0, 1, 2, 3, 3):
        apply(spark.createDataFrame([(epoch,)], "n long"), epoch)
    assert sorted(p.name[-1] for p in tmp_path.iterdir()) == ["2", "3"]
    assert sorted(r.n for r in latest_totals(spark, str(tmp_path)).collect()) == [0, 1, 2, 3]


def test_first_valid_ticket_row_counts_without_python_per_ticket(spark):
    """Of a ticket's rows the valid one with the smallest ``row_id`` counts, whatever the order."""
    day = datetime.date(2024, 3, 1)
    row = lambda i, ticket, minutes: (i, ticket, day, "x", "mail", "a", minutes, 0, 4.0, 30, None)
    raw = spark.createDataFrame([row(3, "t", "50"), row(1, "t", "500"), row(2, "t", "20"), row(4, "u", "40")], SCHEMAS["tickets"])
    tickets = ticket_stream.first_rows(raw)
    assert "Pandas" not in tickets._jdf.queryExecution().toString()
    (month,) = ticket_stream.monthly_totals(tickets).collect()
    assert (month["month"], month["n"], float(month["handle"]), month["sla"]) == ("2024-03", 2, 60.0, 1)


def test_latest_version_and_distinct_lines_count_without_python_per_order(spark):
    """A copy of a line counts once; an order that is refunded later leaves its month."""
    day = datetime.date(2024, 3, 1)
    at = lambda hour: datetime.datetime(2024, 3, 2, hour)
    versions = [(1, 7, day, " Completed", at(3)), (1, 7, day, "pending", at(1)), (2, 7, day, "completed", at(1)), (2, 7, day, "refunded", at(2))]
    price = decimal.Decimal("2.50")
    lines = [(1, 1, 5, 2, price, at(1)), (1, 1, 5, 2, price, at(1)), (2, 1, 5, 1, None, at(1)), (3, 2, 5, 1, price, at(1))]
    tracked = order_stream.tracked_orders(
        spark.createDataFrame(versions, SCHEMAS["shop_orders"]), spark.createDataFrame(lines, SCHEMAS["order_lines"])
    )
    assert "Pandas" not in tracked._jdf.queryExecution().toString()
    assert [tuple(r) for r in order_stream.monthly_totals(tracked).collect()] == [("2024-03", 1, 500, 1)]
