"""The SQL that is sent to a database about one table. It is only text here, so it can be read without a server."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tripledger.errors import SchemaMismatchError
from tripledger.functions.declared import declared_size
from tripledger.sources.dialects import Dialect

TABLE_NAME_PATTERN = re.compile(r"(?:(?P<schema>[A-Za-z]\w*)\.)?(?P<table>[A-Za-z]\w*)")


@dataclass(frozen=True)
class StatementBuilder:
    """The statements about a table, whose name may include its schema, in one dialect."""

    dialect: Dialect
    table: str

    def __post_init__(self) -> None:
        if not TABLE_NAME_PATTERN.fullmatch(self.table):
            raise ValueError(f"not a plain table name: {self.table!r}")

    def tables_in_schema(self) -> str:
        """Lists the ``table_name`` of every table in this table's schema, in upper case."""
        named = TABLE_NAME_PATTERN.fullmatch(self.table)["schema"]
        schema = f"'{named.upper()}'" if named else "UPPER(session_schema)"
        listed = f"({self.dialect.catalog_query}) listed"
        return f"SELECT UPPER(table_name) AS table_name FROM {listed} WHERE UPPER(schema_name) = {schema}"

    def lookup(self) -> str:
        """Gives a row if the catalog lists the table."""
        return f"{self.tables_in_schema()} AND UPPER(table_name) = '{self.table.rpartition('.')[2].upper()}'"

    def create(self, schema: StructType) -> str:
        """Creates the table. In upper case, the quoted names can still be written without quotes."""
        columns = ", ".join(
            f'"{field.name.upper()}" {self.column_type(field)}' for field in schema
        )
        return f"CREATE TABLE {self.table} ({columns})"

    def column_type(self, field: StructField) -> str:
        """The database's type for a declared field."""
        dialect, size = self.dialect, declared_size(field)
        match field.dataType:
            case DecimalType(precision=precision, scale=scale):
                return dialect.number_type.format(size=precision, scale=scale)
            case IntegerType() | LongType():
                return dialect.number_type.format(size=size or len(str(2**63)), scale=0)
            case StringType() if size:
                return (
                    dialect.character_type
                    if size == 1
                    else dialect.text_type.format(size=size)
                )
            case StringType():
                return "CLOB"
            case TimestampNTZType():
                return "TIMESTAMP"
        raise SchemaMismatchError(
            f"a database target cannot declare {field.dataType.simpleString()} columns"
        )

    def count(self) -> str:
        """Counts the rows."""
        return f"SELECT COUNT(*) AS n FROM {self.table}"

    def read(self, condition: str) -> str:
        """What a task asks for, given one of the conditions below."""
        return f"SELECT * FROM {self.table} WHERE {condition}"

    def first_addresses(self, tasks: int) -> str:
        """Finds the addresses at which so many equal parts of the table begin."""
        return self.dialect.address_query.format(table=self.table, tasks=tasks)

    def address_ranges(self, cuts: Sequence[str]) -> list[str]:
        """Conditions that divide the rows at these ascending addresses."""
        name, literal = self.dialect.address
        return _build_range_predicates(name, [literal.format(text=cut) for cut in cuts])

    def rows_per_day(self, time: str) -> str:
        """Counts the rows of each day of a time column."""
        days = f'(SELECT CAST("{time}" AS DATE) AS on_day FROM {self.table}) dated'
        return f"SELECT on_day, COUNT(*) AS n FROM {days} GROUP BY on_day"

    def time_ranges(self, time: str, days: Sequence[str]) -> list[str]:
        """Conditions that divide the rows at the start of these ascending days. One more takes those without a time."""
        ranges = _build_range_predicates(
            f'"{time}"', [f"{{ts '{day} 00:00:00'}}" for day in days]
        )
        return [*ranges, f'"{time}" IS NULL'] if days else ranges


def _build_range_predicates(value: str, cuts: Sequence[str]) -> list[str]:
    if not cuts:
        return ["1 = 1"]
    inner = [f"{value} >= {low} AND {value} < {high}" for low, high in pairwise(cuts)]
    return [f"{value} < {cuts[0]}", *inner, f"{value} >= {cuts[-1]}"]
