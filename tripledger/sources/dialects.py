"""SQL dialect differences that Spark's JDBC source does not handle."""

from dataclasses import dataclass

from tripledger.errors import LoadError


@dataclass(frozen=True)
class Dialect:
    """Database-specific SQL templates and capabilities. Names in braces are format placeholders.

    Attributes:
        catalog_query: lists tables as ``schema_name``, ``table_name`` and the current ``session_schema``.
        number_type: the numeric type with precision ``size`` and scale ``scale``.
        text_type: the string type for up to ``size`` characters.
        character_type: the type that can store any single character.
        address_query: splits ``table`` into ``tasks`` equal ranges and lists their ``first_row`` and ``part`` number.
            Reading by row ID range needs no index and distributes even duplicate rows across tasks.
            If unset, reads are partitioned by time range.
        address: the row ID column name and the template for a row ID literal.
        binds_null_text: whether the database accepts Spark's null binding for VARCHAR columns.
    """

    catalog_query: str
    number_type: str = "DECIMAL({size},{scale})"
    text_type: str = "VARCHAR({size})"
    character_type: str = "CHAR(1)"
    address_query: str | None = None
    address: tuple[str, str] = ("ROWID", "'{text}'")
    binds_null_text: bool = True


DERBY = Dialect(
    catalog_query=(
        "SELECT s.schemaname AS schema_name, t.tablename AS table_name, CURRENT SCHEMA AS session_schema "
        "FROM sys.systables t JOIN sys.sysschemas s ON s.schemaid = t.schemaid WHERE t.tabletype = 'T'"
    ),
    # Derby measures length in UTF-16 code units, and one character may need two.
    character_type="VARCHAR(2)",
    binds_null_text=False,
)

ORACLE = Dialect(
    catalog_query=(
        "SELECT owner AS schema_name, table_name, "
        "SYS_CONTEXT('USERENV', 'CURRENT_SCHEMA') AS session_schema FROM all_tables"
    ),
    number_type="NUMBER({size},{scale})",
    text_type="VARCHAR2({size} CHAR)",
    character_type="CHAR(1 CHAR)",
    # Sampling only determines the boundaries. The resulting ranges always cover every row exactly once.
    address_query=(
        "SELECT ROWIDTOCHAR(MIN(address)) AS first_row, part FROM ("
        "SELECT ROWID AS address, NTILE({tasks}) OVER (ORDER BY ROWID) AS part FROM {table} SAMPLE BLOCK (1)"
        ") GROUP BY part"
    ),
    address=("ROWID", "CHARTOROWID('{text}')"),
)

_DIALECTS_BY_PROTOCOL = {"derby": DERBY, "oracle": ORACLE}


def get_dialect(url: str) -> Dialect:
    """Return the built-in dialect for a JDBC URL."""
    protocol = url.lower().removeprefix("jdbc:").partition(":")[0]
    if protocol not in _DIALECTS_BY_PROTOCOL:
        raise LoadError(
            f"no built-in dialect for {protocol!r} databases; give the connection a Dialect"
        )
    return _DIALECTS_BY_PROTOCOL[protocol]
