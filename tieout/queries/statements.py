"""Reference SQL statements that define each query's expected result, for validation with DuckDB.

Statements favour clarity over scalability and share no code with the library. They read the input
tables by name and may reference other statements as if they were views. Macros that clean cell
values are chained onto an expression, as in `(kunnr).$cell.$repaired.$key`.

The placeholder `{name}` inlines that statement, so it sees any tables redefined by the enclosing
`WITH` clause. `{name given other}` also resolves the statement `other` from the enclosing scope.
"""

import re
from collections.abc import Collection
from functools import cache
from importlib.resources import files
from string import Template

_PLACEHOLDER_PATTERN = re.compile(
    r"\{(?P<name>[a-z_]+)(?: given (?P<given>[a-z_]+))?\}"
)
_WHITESPACE_PATTERN = r"[\pZ\t-\r\x1c-\x1f\x85]"
_SQL_MACROS = {
    "cell": """CASE WHEN v IS NULL OR list_contains([
        'nan', 'NaN', '-nan', '-NaN', 'None', 'none', 'NULL', 'null', 'NA', '<NA>', 'N/A', 'n/a',
        '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
    ], v) THEN '' ELSE v END""",
    "stripped": rf"regexp_replace(v, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')",
    "code": "upper((v).$stripped)",
    "cleaned": r"regexp_replace(v, '[\xa0\x{2000}-\x{200b}\x{feff}]+', ' ', 'g').$stripped",
    "whole_number": """CASE WHEN abs(v) <= 9007199254740992 AND abs(v - round(v)) < 0.000001
        THEN try_cast(round(v) AS BIGINT)::VARCHAR END""",
    "undamaged": r"""coalesce(
        CASE WHEN lower(v) IN ('nan', 'none', '<na>', 'nat') THEN ''
             WHEN regexp_full_match(replace(v, ' ', ''), '[+-]?(\d+\.?\d*|\.\d+)[eE][+-]?\d+')
             THEN (try_cast(replace(v, ' ', '') AS DOUBLE)).$whole_number END,
        regexp_replace(v, '\.0$', ''))""",
    "repaired": "(v).$cleaned.$undamaged",
    "key": r"regexp_replace(v, '^0*(\d+)$', '\1')",
    "partner_text": "regexp_replace((v).$stripped, '^(nan|None|<NA>)$', '')",
    "report_text": "regexp_replace((v).$stripped, '^(nan|none|<na>)$', '', 'i')",
}


@cache
def statement_files() -> dict[str, str]:
    """Return the contents of every `.sql` file in the query packages, keyed by statement name."""
    package_dirs = [
        entry for entry in files("tieout.queries").iterdir() if entry.is_dir()
    ]
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for package_dir in package_dirs
        for file in package_dir.iterdir()
        if file.name.endswith(".sql")
    }


def build_statement(name: str, given: Collection[str] = ()) -> str:
    """Build a statement that depends only on the input tables and the results named in `given`."""
    return expand_sql(f"SELECT * FROM {name}", given)


def expand_sql(sql: str, given: Collection[str] = ()) -> str:
    """Prepend the statements that `sql` depends on as CTEs, and expand placeholders and macros."""
    ctes: dict[str, str] = {}

    def collect_dependencies(statement: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", statement):
            if name in statement_files() and name not in ctes and name not in given:
                collect_dependencies(statement_files()[name])
                ctes[name] = f"{name} AS MATERIALIZED (\n{statement_files()[name]})"

    collect_dependencies(sql)
    if ctes:
        sql = "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{sql}\n)"
    sql = _PLACEHOLDER_PATTERN.sub(
        lambda match: build_statement(match["name"], [match["given"]]), sql
    )
    return Template(sql).safe_substitute(_build_chained_macros())


@cache
def _build_chained_macros() -> dict[str, str]:
    chained_macros: dict[str, str] = {}
    for name, body in _SQL_MACROS.items():
        scoped_body = re.sub(r"\bv\b", f"{name}_input", body)
        lambda_sql = f"lambda {name}_input: {Template(scoped_body).safe_substitute(chained_macros)}"
        chained_macros[name] = (
            f"list_value().list_transform({lambda_sql}).list_extract(1)"
        )
    return chained_macros
