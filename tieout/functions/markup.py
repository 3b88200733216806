"""Column expressions that parse an HTML table or the first sheet of an XML spreadsheet."""

from html.entities import name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    conv,
    decode,
    lit,
    lpad,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    try_element_at,
    unhex,
    when,
)

from tieout.functions.literals import typed_literal
from tieout.functions.text import column_function

TABLE_END_PATTERN = r"(?i)</table\s*>"
ROW_PATTERN = r"(?is)<(?:tr|Row)\b[^>]*?(?:/>|>(.*?)</(?:tr|Row)>)"
CELL_PATTERN = r"(?is)<(?:td|th|Cell)\b[^>]*?(?:/>|>.*?</(?:td|th|Cell)>)"
HTML_ENTITIES = {
    f"&{name};": chr(code_point) for name, code_point in name2codepoint.items()
}
HTML_ENTITIES["&apos;"] = "'"


@column_function
def table_rows(document: Column) -> Column:
    """Extract the inner markup of each complete row in the first table."""
    return regexp_extract_all(
        split(document, TABLE_END_PATTERN, 2)[0], lit(ROW_PATTERN), 1
    )


@column_function
def row_cells(row: Column) -> Column:
    """Extract the markup of each cell in a row."""
    return regexp_extract_all(row, lit(CELL_PATTERN), 0)


@column_function
def stated_column(cell: Column) -> Column:
    """Extract a cell's `Index` attribute, used to skip empty columns, or null if it has none."""
    return regexp_extract(cell, r"""\A<[^>]*Index=["'](\d{1,5})["']""", 1).try_cast(
        "int"
    )


@column_function
def may_skip_columns(markup: Column) -> Column:
    """Check whether any cell may have a `stated_column`. False positives are possible."""
    return markup.contains("Index=")


@column_function
def plain_text(markup: Column) -> Column:
    """Strip tags from the markup and decode its character references."""

    def decode_entity(token: Column) -> Column:
        decimal = regexp_extract(token, r"\A&#(\d{1,7});", 1).try_cast("int")
        hexadecimal = conv(
            regexp_extract(token, r"\A&#[xX](\p{XDigit}{1,6});", 1), 16, 10
        )
        code_point = coalesce(decimal, hexadecimal.try_cast("int"))
        is_valid_code_point = code_point.between(1, 0x10FFFF) & ~code_point.between(
            0xD800, 0xDFFF
        )
        utf32_hex_with_bom = concat(lit("0000FEFF"), lpad(F.hex(code_point), 8, "0"))
        named_entity = try_element_at(
            typed_literal(HTML_ENTITIES, "map<string, string>"), token
        )
        return (
            when(~token.startswith("&"), token)
            .when(is_valid_code_point, decode(unhex(utf32_hex_with_bom), "UTF-32"))
            .otherwise(coalesce(named_entity, token))
        )

    text_without_tags = regexp_replace(markup, "<[^>]*>", "")
    tokens = regexp_extract_all(text_without_tags, lit(r"&#?\w+;|&|[^&]+"), 0)
    decoded_text = array_join(transform(tokens, decode_entity), "")
    return when(markup.contains("&"), decoded_text).otherwise(text_without_tags)
