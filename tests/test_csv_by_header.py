"""CSV files whose columns vary, read in blocks that cut through quoted values."""

from __future__ import annotations

import csv
import io
import random

import pytest
from contrail.sources.flights import FIELD_NAMES, RAW_COLUMNS, read_flight_csv_by_header


def written(rows, order, line_end="\n"):
    out = io.StringIO()
    writer = csv.writer(out, lineterminator=line_end)
    writer.writerow([name.upper() for name in order])
    writer.writerows([[row[name] for name in order] for row in rows])
    return out.getvalue()


@pytest.mark.parametrize("block_bytes", [700, 1 << 20])
def test_blocks_join_to_the_same_records(spark, scratch, block_bytes):
    """Values made up for the test: line breaks, commas and quotes within values, some longer than a block."""
    pick = random.Random(2)
    odd = ["plain", "a,b", 'say ""no""', "two\nlines", '"\n"\n', "x\r\ny", "long\n" * 400, "7", " padded "]
    rows = [{name: pick.choice(odd[:6] + odd[7:]) if pick.random() < 0.2 else str(k) for name in FIELD_NAMES} for k in range(300)]
    rows[100]["tail_number"] = odd[6]
    parts = {"1999.csv": (rows[:150], FIELD_NAMES, "\n"), "2000.csv": (rows[150:], FIELD_NAMES[::-1], "\r\n")}
    for name, (part, order, end) in parts.items():
        text = written(part, order, end)
        header = text.split(end, 1)[0]
        with open(f"{scratch}/{name}", "w", newline="") as file:
            file.write(text + header + end + end)  # the header once more, and a blank line
    with open(f"{scratch}/2001.csv", "w") as file:
        file.write("1,2,3\n")  # no header, no rows
    spark.conf.set("spark.sql.files.maxPartitionBytes", block_bytes)
    spark.conf.set("spark.sql.files.openCostInBytes", 1)
    try:
        found = read_flight_csv_by_header(spark, scratch)
        got = sorted(tuple(row) for row in found.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert found.columns == RAW_COLUMNS
    assert got == sorted((*(row[name] for name in FIELD_NAMES), source) for source, (part, *_) in parts.items() for row in part)
