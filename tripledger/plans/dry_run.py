"""Dry run of a database load that needs no server or credentials."""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StructField

from tripledger import trips
from tripledger.functions.declared import exceeds_size_sql, cast_to_declared_sql
from tripledger.operators.conform import select_required_columns
from tripledger.sources.database import ConnectionConfig
from tripledger.sources.dialects import ORACLE
from tripledger.sources.statements import StatementBuilder
from tripledger.storage import Folder, Location

_TYPE = re.compile(r"(?P<name>\w+)(?:\((?P<size>\d+)(?:,(?P<scale>\d+))?)?")


def dry_run_oracle_load(
    source_df: DataFrame,
    script_path: Folder,
    table: str = ConnectionConfig.table,
    parallelism: int = ConnectionConfig.parallelism,
) -> DataFrame:
    """Write the SQL for an Oracle load to a new file at ``script_path`` and check the trips against the column types.

    Returns one row per column of the table an initial load creates, with ``column_position``, ``column_name``,
    ``data_type``, ``data_size`` and ``data_scale``. ``unfit_values`` counts source values the column cannot store,
    whose rows a load would reject. ``rounded_values`` counts the remaining numeric values that would be rounded.
    """
    builder = StatementBuilder(ORACLE, table)
    Location(source_df.sparkSession, script_path).write_bytes(
        build_load_script(builder, parallelism).encode()
    )
    trips_df = select_required_columns(source_df, trips.COLUMNS)
    source_types = {field.name: field.dataType for field in trips_df.schema}
    report_exprs = (
        _column_report_sql(
            position, field, builder.column_type(field), source_types.get(field.name)
        )
        for position, field in enumerate(trips.DATABASE_SCHEMA, 1)
    )
    return trips_df.selectExpr(f"array({', '.join(report_exprs)}) AS columns").select(
        F.inline("columns")
    )


def build_load_script(builder: StatementBuilder, parallelism: int) -> str:
    """Build the SQL a load runs against a database with row addresses (such as ROWID), excluding Spark's inserts."""
    boundaries = [
        f"<first_row of part {partition}>" for partition in range(2, parallelism + 1)
    ]
    steps = {
        "Look the table up by name": [builder.lookup()],
        "If it is absent, create it": [builder.create(trips.DATABASE_SCHEMA)],
        "Otherwise cut it into parts": [builder.first_addresses(parallelism)],
        "Read one part per task": list(
            map(builder.read, builder.address_ranges(boundaries))
        ),
        "After the rows have been written, check their number": [builder.count()],
    }
    return "\n".join(
        f"-- {purpose}\n" + "".join(f"{sql};\n" for sql in statements)
        for purpose, statements in steps.items()
    )


def _column_report_sql(
    position: int, field: StructField, declared_type: str, source_type: DataType | None
) -> str:
    """Build the aggregate SQL for one column's report row. ``source_type`` is None for columns the load derives."""
    overflow_sql = rounded_sql = "false"
    if source_type is not None:
        overflow_sql = exceeds_size_sql(field, source_type) or "false"
    if isinstance(source_type, NumericType):
        rounded_sql = f"NOT ({overflow_sql}) AND {cast_to_declared_sql(field, source_type)} != {field.name}"
    type_match = _TYPE.match(declared_type)
    return f"""struct(
        {position} AS column_position, '{field.name}' AS column_name, '{type_match["name"]}' AS data_type,
        int({type_match["size"] or "NULL"}) AS data_size, int({type_match["scale"] or "NULL"}) AS data_scale,
        count_if({rounded_sql}) AS rounded_values, count_if({overflow_sql}) AS unfit_values)"""
