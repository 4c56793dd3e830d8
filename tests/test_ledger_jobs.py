import csv
from datetime import date, datetime
from itertools import pairwise
from pathlib import Path

import pytest

from tests.support import assert_rows_equal, count_rows_read
from tests.test_snapshots import (
    LEDGER_LINE_SCHEMA,
    expected_snapshots,
    line,
    generate_ledger,
)
from tillwise.jobs import ledger
from tillwise.operators.snapshots import snapshot_calendar
from tillwise.plans.retail import raw_ledger
from tillwise.sources.outputs import Output

START, END = date(2010, 3, 1), date(2011, 8, 1)


def expected_snapshots_to_date(lines) -> list[tuple]:
    calendar = snapshot_calendar(START, END, max(row[3] for row in lines).date())
    return expected_snapshots(lines, calendar.dates)


@pytest.fixture
def extracts(folder) -> list[str]:
    csv_files = {
        "old.csv": "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country\n"
        + '1,A,"JUG, 9""\nTALL",2,2010-01-01 10:30:00,1.5,123.0,X\n' * 2,
        "new.csv": "Country,CustomerID,UnitPrice,InvoiceDate,Quantity,Description,StockCode,InvoiceNo\n"
        "Y,,NaN,2011-01-01T00:00:00,-1,,b ,C2\n",
    }
    for name, text in csv_files.items():
        Path(folder, name).write_text(text)
    return [f"{folder}/{name}" for name in csv_files]


def test_ingest_unions_extracts_idempotently_after_failed_load(
    spark, table, extracts, folder
):
    output_path = f"{folder}/raw"
    with pytest.raises(RuntimeError), Output(
        spark, output_path
    ).publish() as partial_version:
        partial_version.write("ledger", table("invoice string", [("left over",)]))
        raise RuntimeError("stopped")
    first_version = ledger.ingest_extracts(spark, extracts, output_path)
    expected = [
        ("1", "A", 'JUG, 9"\nTALL', 2, datetime(2010, 1, 1, 10, 30), 1.5, 123, "X")
    ] * 2
    expected.append(("C2", "b ", None, -1, datetime(2011, 1, 1), None, None, "Y"))
    assert_rows_equal(ledger.read_ledger(spark, output_path), expected)
    assert (
        ledger.ingest_extracts(spark, extracts, output_path).path == first_version.path
    )
    assert ledger.ingest_extracts(
        spark, extracts[:1], output_path, force=True
    ).facts == {"lines": 2}


def test_snapshot_job_writes_sorted_csv_and_run_metadata(spark, table, folder):
    lines = generate_ledger(1)
    version = ledger.build_snapshots(
        spark, table(LEDGER_LINE_SCHEMA, lines), folder, START, END
    )
    assert_rows_equal(version.read("snapshots"), expected_snapshots_to_date(lines))
    assert version.facts["skipped_dates"] == ["2011-07-01", "2011-08-01"]
    assert (version.facts["kept_lines"], version.facts["customers"]) == (len(lines), 21)
    sort_keys = [
        (row["snapshot_date"], row["customer_id"])
        for part_file in sorted(Path(version.path, "snapshots").glob("*.csv"))
        for row in csv.DictReader(part_file.read_text().splitlines())
    ]
    assert sort_keys == sorted(sort_keys)


def test_incremental_refresh_matches_full_build_after_each_batch(
    spark, table, folder, monkeypatch
):
    monkeypatch.setattr(ledger, "MAX_LISTED_KEYS", 2)
    lines = sorted(generate_ledger(2), key=lambda row: row[3])
    late = [*lines[10:300:9], line(77, datetime(2010, 1, 5))]
    on_time = [row for i, row in enumerate(lines) if i not in range(10, 300, 9)]
    batches = [on_time[:60], on_time[60:250], [], on_time[250:] + late]
    ingested, added_in = [], {}
    for batch_id, batch in enumerate(batches, 1):
        snapshots = ledger.refresh_snapshots(
            spark, table(LEDGER_LINE_SCHEMA, batch), batch_id, folder, START, END
        )
        ingested += batch
        expected = [
            (*row, added_in.setdefault(row[:2], batch_id))
            for row in expected_snapshots_to_date(ingested)
        ]
        assert_rows_equal(snapshots.read(), expected)
    assert set(added_in.values()) == {2, 4}
    assert_rows_equal(
        ledger.refresh_snapshots(
            spark, table(LEDGER_LINE_SCHEMA, late), 4, folder, START, END
        ).read(),
        expected,
    )


def test_chronological_refresh_resumes_from_stored_snapshots(spark, table, folder):
    lines = [
        *generate_ledger(4),
        line(88, datetime(2010, 1, 1)),
        line(88, datetime(2010, 2, 1, 0, 0, 1)),
    ]
    cutoffs = [
        datetime.min,
        datetime(2010, 12, 20),
        datetime(2011, 2, 3),
        datetime(2011, 7, 1),
        datetime.max,
    ]
    for batch_id, (start, end) in enumerate(pairwise(cutoffs)):
        batch = [row for row in lines if start <= row[3] < end]
        snapshots = ledger.refresh_snapshots(
            spark, table(LEDGER_LINE_SCHEMA, batch), batch_id, folder, START, END
        )
        assert_rows_equal(
            snapshots.read().drop("added_in"),
            expected_snapshots_to_date([row for row in lines if row[3] < end]),
        )


def test_single_late_arriving_line_avoids_full_history_scan(
    spark, table, data_root, folder
):
    history_df = raw_ledger(spark, f"{data_root}/sf0.1")
    ledger.refresh_snapshots(spark, history_df, 1, folder, START, END)
    customer_id = history_df.agg({"customer_id": "median"}).first()[0]
    late_df = table(LEDGER_LINE_SCHEMA, [line(int(customer_id), datetime(2009, 12, 2))])
    rows_read = count_rows_read(
        spark, lambda: ledger.refresh_snapshots(spark, late_df, 2, folder, START, END)
    )
    assert 0 < rows_read < history_df.count() / 10
