"""End-to-end tests for every CLI command, covering arguments, written data and console output."""

import json
import uuid

import pytest

from tests.awkward_data import to_csv_line, reversal
from tests.support import to_multiset, deliver, read_visible_files, trip
from tripledger import cli
from tripledger.cli import commands
from tripledger.cli.catalog import REPORTS


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a function that runs a CLI command, expanding ``@`` to ``tmp_path``, and returns its output."""
    deliver(tmp_path / "in", "2025-01", [trip(0), trip(0), trip(1), trip(2, extra=1e9)])
    deliver(tmp_path / "in", "2025-02", [reversal(trip(1))])

    def run_command(command_line, status=0):
        assert (
            cli.main(command_line.replace("@", f"{tmp_path}/").split(), spark) == status
        )
        captured = capsys.readouterr()
        return (
            json.loads(captured.out)
            if captured.out.startswith(("{", "["))
            else captured.out or captured.err
        )

    return run_command


def stored(spark, path, *columns):
    return to_multiset(spark.read.parquet(str(path)), *columns)


def test_file_commands(spark, tmp_path, run):
    assert (
        run("load-files --input @in --target @csv --month 2025-03")["status"]
        == "skipped"
    )
    assert "repeats keys" in run(
        "load-files --input @in --target @csv --month 2025-01 --mode strict", status=1
    )
    assert (
        run("load-files --input @in --target @csv --month 2025-01 --single-file")[
            "batch_rows"
        ]
        == 4
    )
    assert len(read_visible_files(tmp_path / "csv")) == 1
    # The second line is intentionally malformed.
    (tmp_path / "csv/more.csv").write_text("VendorID,\n2,2025\n")
    assert run("damaged-lines --target @csv --quarantine @damaged") == {
        "damaged_lines": 1
    }
    assert (
        run("validate --input @in --output @good --quarantine @bad")[0][
            "quarantined_rows"
        ]
        == 1
    )
    run("report load-changes --input @in --stored @csv --output @report")
    assert stored(spark, tmp_path / "report") == to_multiset(
        [("2025-01", 0, 0, 3, 0), ("2025-02", 0, 1, 0, 2)]
    )


def test_database_commands(tmp_path, run):
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    (tmp_path / "jdbc.json").write_text('{"create": "true", "batchsize": 2}')
    table_args = (
        "--table TRIPS --properties @jdbc.json --parallelism 2 --journal @journal"
    )
    run("load-files --input @in --target @csv --month 2025-02")
    assert run(f"migrate --target @csv --url {url} {table_args}")["first_load"]
    assert (
        run(f"load-database --input @in --month 2025-01 --url {url} {table_args}")[
            "unfit_rows"
        ]
        == 1
    )
    assert (
        run(
            f"catch-up-database --input @in --load-time 2025-08-01 --url {url} {table_args}"
        )["batch_rows"]
        == 5
    )
    assert "repeat" in run(
        f"report duplicate-keys --input @in --stored {url} {table_args}"
    )
    for command in (
        "repair",
        "rekey",
        "recover",
        "export --output @export --single-file",
    ):
        run(f"{command} --url {url} {table_args}")
    (exported_csv,) = read_visible_files(tmp_path / "export").values()
    audit_values = [
        line.split(",")[-2:] for line in exported_csv.decode().splitlines()[1:]
    ]
    assert [(len(key_hash), load_time) for key_hash, load_time in audit_values] == [
        (64, "2025-08-01T00:00:00.000000")
    ] * 2


def test_parquet_commands_produce_consistent_results(spark, tmp_path, run):
    results = run(
        "load-period --input @in --target @period --first 2025-01 --last 2025-03"
    )
    assert [result["status"] for result in results] == ["loaded", "loaded", "skipped"]
    run("backfill --input @in --target @backfill")
    run("stream-upsert --input @in --target @stream --checkpoint @checkpoint")
    run(
        "load-with-totals --input @in --target @period --output @totals --month 2025-02"
    )
    run("merge-editions --input @in --output @editions")
    expected = to_multiset([("2025-01", 12.5)] * 3 + [("2025-02", -12.5)])
    for output_dir in ("period", "backfill", "stream", "editions"):
        assert (
            stored(spark, tmp_path / output_dir, "batch_month", "fare_amount")
            == expected
        )
    assert stored(spark, tmp_path / "totals", "trips", "row_count") == to_multiset(
        [(3, 4)]
    )
    assert "anomaly_score" in run("report anomalies --input @in --stored @period")


def test_undo_history_and_maintenance_commands(spark, tmp_path, run):
    run(
        "load-period --input @in --target @lake --first 2025-01 --last 2025-02 --overrule"
    )
    assert run("undo --target @lake") == {"undone": True, "removed_rows": 1}
    (deletable_dir,) = run("expendable --journal @lake.journal --keep 2")
    assert deletable_dir.endswith("/00000001-2025-01/staged")
    run("start-history --stored @lake --target @history")
    assert (
        run("load-history --input @in --target @history --month 2025-02")["batch_rows"]
        == 1
    )
    run("merge-editions --input @in --output @editions")
    assert run("apply-withdrawals --input @in --target @editions") == {
        "withdrawn_trips": 0
    }
    assert "NUMBER" in run("rehearse-oracle --input @in --script @load.sql")
    assert run("check-headers --target @absent") == {"reordered": [], "unusable": []}


def test_stream_commands(spark, tmp_path, run):
    run("load-period --input @in --target @target --first 2025-02 --last 2025-02")
    run("stream-new-trips --input @in --stored @target --output @new --checkpoint @one")
    run("stream-hourly-totals --input @in --output @hourly --checkpoint @two")
    run(
        "stream-reversals --input @in --output @pairs --fares @fares --checkpoint @three"
    )
    assert stored(spark, tmp_path / "new", "extra") == to_multiset([(0.5,), (1e9,)])
    assert stored(
        spark, tmp_path / "hourly", "row_count", "reversal_rows"
    ) == to_multiset([(2, 0), (2, 1), (1, 0)])
    assert stored(
        spark, tmp_path / "pairs", "fare_month", "reversal_month"
    ) == to_multiset([("2025-01", "2025-02")])


def test_zone_lookup_is_read_from_csv_and_updated(spark, tmp_path, run):
    header = '"LocationID","Borough","Zone","service_zone"'
    (tmp_path / "zones.csv").write_text(
        f'{header}\n10,"North","Field, ""East""","N/A"\n20,"South","Quay","Core"\n'
    )
    (tmp_path / "updates.csv").write_text(
        f"{header},published_at\n20,West,Quay,,2025-02-01 00:00:00\n"
    )
    run("update-zones --zones @zones.csv --updates @updates.csv --output @zones")
    assert stored(
        spark, tmp_path / "zones", "borough", "zone_name", "service_zone", "outcome"
    ) == to_multiset(
        [
            ("North", 'Field, "East"', "N/A", "retained"),
            ("West", "Quay", None, "updated"),
        ]
    )


@pytest.mark.parametrize("name", REPORTS)
def test_every_report_accepts_real_files_and_targets(
    tmp_path, run, awkward, monkeypatch, name
):
    deliver(tmp_path / "in", "2025-01_20250301T000000", [trip(0)])
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv/part.csv").write_text(to_csv_line())
    captured_columns = []
    monkeypatch.setattr(
        commands,
        "_present",
        lambda result, output_folder: captured_columns.append(result.columns),
    )
    zone_args = (
        f"--zones {awkward}/taxi_zones.parquet --updates {awkward}/zone_updates.parquet"
    )
    run(f"report {name} --input @in --stored @csv --target @csv {zone_args}")
    assert len(captured_columns) == 1


def test_report_error_identifies_missing_input(run):
    assert "--stored is needed" in run("report load-changes --input @in", status=1)
    assert "has no monthly file" in run("report preview --input @nowhere", status=1)


def test_resolves_query_by_name(run, small_data):
    assert "key_count" in run(f"query batch_control_totals --data {small_data}")


@pytest.mark.parametrize(
    "line",
    [
        "load-files --input @in --target @csv --month January",
        "load-files --input @in",
        "query nonsense --data @",
    ],
)
def test_usage_errors(run, line):
    with pytest.raises(SystemExit, match="2"):
        run(line)
