"""Column expressions that split rows of delimited text into cells.

A cell counts as quoted only if it starts and ends with a quote and escapes inner quotes by doubling
them. Any other quote, such as one in an unquoted company name, is treated as a literal character.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

# Matches a quoted cell up to its closing quote. It never backtracks, so cells can be any length.
OPEN_QUOTED_CELL_PATTERN = '"[^"]*+(?:""[^"]*+)*+'


def split_cells(row: Column, delimiter: str) -> Column:
    """Split a row into an array of cell values, unquoting and unescaping quoted cells."""

    def unquote(cell: Column) -> Column:
        unescaped = replace(cell.substr(lit(2), length(cell) - 2), lit('""'), lit('"'))
        is_quoted = cell.startswith('"') & cell.rlike(
            rf'\A{OPEN_QUOTED_CELL_PATTERN}"\z'
        )
        return when(is_quoted, unescaped).otherwise(cell)

    terminated_row = concat(row, lit(delimiter))
    parsed_cells = transform(
        regexp_extract_all(terminated_row, lit(_cell_pattern(delimiter)), 1), unquote
    )
    return when(row.contains('"'), parsed_cells).otherwise(
        split(row, _escape_delimiter(delimiter))
    )


def has_odd_quotes(line: Column) -> Column:
    """Check whether a line has an odd number of quotes, so may open or close a multiline cell."""
    return (octet_length(line) - octet_length(replace(line, lit('"')))) % 2 == 1


def ends_in_quoted_cell(line: Column, delimiter: str) -> Column:
    """Check whether a line, parsed as the start of a row, ends inside an unclosed quoted cell."""
    complete_cells_pattern = (
        rf"(?:(?!{OPEN_QUOTED_CELL_PATTERN}\z){_cell_pattern(delimiter)})*+"
    )
    return has_odd_quotes(line) & line.rlike(
        rf"\A{complete_cells_pattern}{OPEN_QUOTED_CELL_PATTERN}\z"
    )


def _cell_pattern(delimiter: str) -> str:
    escaped_delimiter = _escape_delimiter(delimiter)
    return f'({OPEN_QUOTED_CELL_PATTERN}"|[^{escaped_delimiter}]*+){escaped_delimiter}'


def _escape_delimiter(delimiter: str) -> str:
    return delimiter if delimiter.isalnum() else f"\\{delimiter}"
