"""Registry of the reports and queries that can be run by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tripledger import queries
from tripledger.cli.options import Given
from tripledger.models import anomalies, checks
from tripledger.reports import audits, changes, deliveries, totals, zones

_BATCH_INPUTS = (Given.batches,)
_EDITION_INPUTS = (Given.batches, Given.reissues)
_TARGET_AND_BATCH_INPUTS = (Given.stored_trips, Given.batches)

# Maps each report name to its function and the loaders for its input DataFrames.
REPORTS: dict[
    str, tuple[Callable[..., DataFrame], tuple[Callable[[Given], DataFrame], ...]]
] = {
    "preview": (deliveries.preview, _BATCH_INPUTS),
    "column-profile": (deliveries.column_profile, _BATCH_INPUTS),
    "quantiles": (deliveries.quantiles, _BATCH_INPUTS),
    "distinct-keys": (deliveries.distinct_key_estimates, _BATCH_INPUTS),
    "merge-size": (deliveries.merge_size_estimates, _TARGET_AND_BATCH_INPUTS),
    "control-totals": (totals.control_totals, _BATCH_INPUTS),
    "unbalanced-totals": (totals.unbalanced_totals, _BATCH_INPUTS),
    "net-amounts": (totals.net_amounts, _TARGET_AND_BATCH_INPUTS),
    "load-changes": (changes.load_changes, _TARGET_AND_BATCH_INPUTS),
    "change-feed": (changes.change_feed, _TARGET_AND_BATCH_INPUTS),
    "changed-columns": (changes.changed_columns, _TARGET_AND_BATCH_INPUTS),
    "discarded-corrections": (changes.discarded_corrections, _TARGET_AND_BATCH_INPUTS),
    "late-arrivals": (changes.late_arrivals, _TARGET_AND_BATCH_INPUTS),
    "edition-changes": (changes.edition_changes, _EDITION_INPUTS),
    "withdrawn-trips": (changes.withdrawn_trips, _EDITION_INPUTS),
    "duplicate-keys": (audits.duplicate_keys, _TARGET_AND_BATCH_INPUTS),
    "retimed-trips": (audits.retimed_trips, _TARGET_AND_BATCH_INPUTS),
    "hash-collisions": (audits.hash_collisions, _TARGET_AND_BATCH_INPUTS),
    "hash-losses": (audits.trips_lost_to_hash_matches, _TARGET_AND_BATCH_INPUTS),
    "hash-growth": (audits.hash_matched_growth, _TARGET_AND_BATCH_INPUTS),
    "stale-hashes": (audits.stale_hashes, (Given.stored_trips,)),
    "reconcile": (audits.reconcile, (Given.csv_trips, Given.stored_trips)),
    "with-zones": (zones.with_zones, (*_BATCH_INPUTS, Given.zone_lookup)),
    "unknown-zones": (zones.unknown_zones, (*_BATCH_INPUTS, Given.zone_lookup)),
    "borough-flows": (
        zones.borough_flows,
        (*_TARGET_AND_BATCH_INPUTS, Given.zone_lookup),
    ),
    "borough-restatement": (
        zones.borough_restatement,
        (*_TARGET_AND_BATCH_INPUTS, Given.zone_lookup, Given.zone_updates),
    ),
    "expected-fares": (checks.expected_fares, _BATCH_INPUTS),
    "rate-codes": (checks.proposed_rate_codes, _BATCH_INPUTS),
    "anomalies": (anomalies.score_incoming_trips, _TARGET_AND_BATCH_INPUTS),
}

# Discover all functions in the queries package whose first two parameters are (spark, data_dir).
QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in pkgutil.iter_modules(queries.__path__, prefix=f"{queries.__name__}.")
    for name, function in inspect.getmembers(
        importlib.import_module(module.name), inspect.isfunction
    )
    if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}
