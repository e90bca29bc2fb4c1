"""CLI commands. Each command is named after its function and uses the function's docstring as help text."""

from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tripledger.cli.catalog import QUERIES, REPORTS
from tripledger.cli.options import STREAMING_OPTIONS, LOAD_RULE_OPTIONS, TABLE, Given
from tripledger.plans import (
    daily_totals,
    database_load,
    dry_run,
    file_load,
    history_load,
    lake_load,
    maintenance,
    quarantine,
    transfer,
)
from tripledger.plans.outcome import LoadReport
from tripledger.sources.folders import ParquetFolder
from tripledger.sources.journal import Journal
from tripledger.sources.monthly import current_month
from tripledger.sources.partitioned import PartitionedFolder
from tripledger.sources.trip_targets import trip_csv_target, trip_database_target
from tripledger.storage import Location
from tripledger.streaming import hourly_totals, loads, reversals

Job = Callable[[SparkSession, Given], object]


class Command(NamedTuple):
    """A registered job with its required options, optional options and any selectable names."""

    run: Job
    required: Sequence[str]
    optional: Sequence[str]
    choices: Collection[str]


COMMANDS: dict[str, Command] = {}


def _register_command(
    *required: str, optional: Sequence[str] = (), choices: Collection[str] = ()
) -> Callable[[Job], Job]:
    def register(job: Job) -> Job:
        COMMANDS[job.__name__.replace("_", "-")] = Command(
            job, required, optional, choices
        )
        return job

    return register


@_register_command(
    "input", "url", optional=("month", "sample", *TABLE, *LOAD_RULE_OPTIONS)
)
def load_database(spark: SparkSession, given: Given) -> LoadReport:
    """Merge one month's file into the database table."""
    return database_load.load_month_to_database(
        spark,
        given.input,
        given.connection(),
        given.month,
        rules=given.rules(),
        sample_fraction=given.sample,
    )


@_register_command("input", "url", optional=(*TABLE, *LOAD_RULE_OPTIONS))
def catch_up_database(spark: SparkSession, given: Given) -> LoadReport:
    """Merge all monthly files into the database table with one overwrite."""
    return database_load.catch_up_database(
        spark, given.input, given.connection(), rules=given.rules()
    )


@_register_command(
    "input",
    "target",
    optional=("month", "mode", "single-file", "by-header", "max-damaged"),
)
def load_files(spark: SparkSession, given: Given) -> LoadReport:
    """Merge one month's file into a folder of CSV files."""
    return file_load.load_month_to_files(
        spark,
        given.input,
        given.target,
        given.month,
        mode=given.mode,
        single_file=given.single_file,
        by_header=given.by_header,
        max_damaged=given.max_damaged,
    )


@_register_command("input", "target", "first", "last", optional=("overrule",))
def load_period(spark: SparkSession, given: Given) -> list[dict]:
    """Upsert each month of a period into the partitioned target."""
    runs = lake_load.load_period(
        spark,
        given.input,
        given.target,
        given.first,
        given.last,
        overrule=given.overrule,
    )
    return [run._asdict() for run in runs]


@_register_command("target")
def undo(spark: SparkSession, given: Given) -> dict:
    """Roll back the last load of the partitioned target."""
    removed_df = lake_load.undo_last_load(spark, given.target)
    return {
        "undone": removed_df is not None,
        "removed_rows": 0 if removed_df is None else removed_df.count(),
    }


@_register_command("stored", "target", optional=TABLE)
def start_history(spark: SparkSession, given: Given) -> None:
    """Initialize the trip version history from an existing target."""
    history_load.start_history(given.stored_trips(), given.target)


@_register_command("input", "target", optional=("month",))
def load_history(spark: SparkSession, given: Given) -> LoadReport:
    """Add one month's file to the trip version history."""
    return history_load.add_month_to_history(
        spark, given.input, given.target, given.month or current_month()
    )


@_register_command("input", "target", "output", optional=("month",))
def load_with_totals(spark: SparkSession, given: Given) -> LoadReport:
    """Upsert one month into the partitioned target and refresh the daily totals."""
    month = given.month or current_month()
    return daily_totals.load_month_with_totals(
        spark, given.input, given.target, given.output, month
    )


@_register_command("input", "target")
def backfill(spark: SparkSession, given: Given) -> LoadReport:
    """Upsert all monthly files into the partitioned target at once."""
    return lake_load.backfill(spark, given.input, given.target)


@_register_command("input", "output", optional=("stored", *TABLE))
def merge_editions(spark: SparkSession, given: Given) -> LoadReport:
    """Rebuild a snapshot from the original and republished monthly files."""
    return lake_load.merge_editions(
        spark, given.input, given.output, given.stored_trips() if given.stored else None
    )


@_register_command("input", "target", optional=("stored", *TABLE))
def apply_withdrawals(spark: SparkSession, given: Given) -> dict:
    """Delete trips from a merge-editions snapshot if newer editions have dropped them."""
    stored_df = given.stored_trips() if given.stored else None
    return {
        "withdrawn_trips": lake_load.apply_withdrawals(
            spark, given.input, given.target, stored_df
        )
    }


@_register_command("zones", "updates", "output")
def update_zones(spark: SparkSession, given: Given) -> None:
    """Publish the zone lookup with its corrections applied."""
    maintenance.update_zones(
        spark, given.zone_lookup(), given.zone_updates(), given.output
    )


@_register_command("input", "output", "quarantine")
def validate(spark: SparkSession, given: Given) -> list[dict]:
    """Validate the monthly files and split them into accepted and quarantined rows."""
    return [
        result._asdict()
        for result in quarantine.validate_batches(
            given.batches(), given.output, given.quarantine
        )
    ]


@_register_command("target", "quarantine")
def damaged_lines(spark: SparkSession, given: Given) -> dict:
    """Copy the malformed lines of a CSV target to a quarantine folder."""
    return {
        "damaged_lines": quarantine.quarantine_malformed_lines(
            spark, given.target, given.quarantine
        )
    }


@_register_command("target")
def check_headers(spark: SparkSession, given: Given) -> dict:
    """List the files in a CSV target with reordered or unusable headers."""
    headers = trip_csv_target(spark, given.target).headers()
    return {"reordered": headers.reordered, "unusable": headers.unusable}


@_register_command("input", "script", optional=("table", "parallelism", "output"))
def rehearse_oracle(spark: SparkSession, given: Given) -> None:
    """Dry-run an Oracle load: write the SQL script and report values that the table would round or reject."""
    _present(
        dry_run.dry_run_oracle_load(
            given.batches(), given.script, given.table, given.parallelism
        ),
        given.output,
    )


@_register_command("journal", optional=("keep",))
def expendable(spark: SparkSession, given: Given) -> list[str]:
    """List the journal folders that a cleanup job can safely delete."""
    return list(
        map(str, Journal(Location(spark, given.journal)).expendable(given.keep))
    )


@_register_command("target", "url", optional=("load-time", "replace", *TABLE))
def migrate(spark: SparkSession, given: Given) -> LoadReport:
    """Copy a CSV target into a new database table."""
    return transfer.migrate_to_database(
        spark,
        given.target,
        given.connection(),
        load_time=given.load_time,
        replace=given.replace,
    )


@_register_command("url", "output", optional=("single-file", *TABLE))
def export(spark: SparkSession, given: Given) -> None:
    """Export the database table to CSV files."""
    transfer.export_to_csv(
        spark, given.connection(), given.output, single_file=given.single_file
    )


@_register_command("url", optional=("fingerprints", *TABLE))
def repair(spark: SparkSession, given: Given) -> None:
    """Remove duplicate rows from the database table."""
    maintenance.deduplicate_target(
        trip_database_target(spark, given.connection()), fingerprints=given.fingerprints
    )


@_register_command("url", optional=TABLE)
def rekey(spark: SparkSession, given: Given) -> None:
    """Replace the database table's 32-bit key hashes with fingerprints."""
    maintenance.rekey(trip_database_target(spark, given.connection()))


@_register_command("url", optional=TABLE)
def recover(spark: SparkSession, given: Given) -> None:
    """Finish an interrupted overwrite of the database table without loading new data."""
    trip_database_target(spark, given.connection()).recover()


@_register_command("input", "target", "checkpoint", optional=STREAMING_OPTIONS)
def stream_upsert(spark: SparkSession, given: Given) -> None:
    """Upsert files into the partitioned target as they arrive."""
    loads.start_upsert(spark, given.feed(), given.target).awaitTermination()


@_register_command(
    "input", "stored", "output", "checkpoint", optional=(*STREAMING_OPTIONS, *TABLE)
)
def stream_new_trips(spark: SparkSession, given: Given) -> None:
    """Append incoming rows to the output if their key is not in the existing target."""
    target = given.any_target()
    stored = (
        target
        if isinstance(target, PartitionedFolder) and target.exists()
        else given.stored_trips()
    )
    loads.start_append_new(spark, given.feed(), stored, given.output).awaitTermination()


@_register_command("input", "output", "checkpoint", optional=STREAMING_OPTIONS)
def stream_hourly_totals(spark: SparkSession, given: Given) -> None:
    """Update totals per pickup hour and zone as files arrive."""
    hourly_totals.start_hourly_totals(
        spark, given.feed(), given.output
    ).awaitTermination()


@_register_command("input", "output", "fares", "checkpoint", optional=STREAMING_OPTIONS)
def stream_reversals(spark: SparkSession, given: Given) -> None:
    """Match reversals to their original fares as files arrive."""
    reversals.start_reversal_matching(
        spark, given.feed(), given.output, given.fares
    ).awaitTermination()


@_register_command(
    optional=("input", "stored", "target", "zones", "updates", "output", *TABLE),
    choices=REPORTS,
)
def report(spark: SparkSession, given: Given) -> None:
    """Run a read-only report on monthly files and targets. Without --output, show the first rows."""
    build_report, readers = REPORTS[given.name]
    _present(build_report(*(reader(given) for reader in readers)), given.output)


@_register_command("data", optional=("output",), choices=QUERIES)
def query(spark: SparkSession, given: Given) -> None:
    """Run a job or report against a data folder. Without --output, show the first rows."""
    _present(QUERIES[given.name](spark, given.data), given.output)


def _present(df: DataFrame, output_folder: str | None) -> None:
    if output_folder is None:
        df.show(truncate=False)
    else:
        ParquetFolder(df.sparkSession, output_folder).publish(df)
