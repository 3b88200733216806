"""Column expressions that locate fields in a sheet's header row, given as an array of strings."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_position,
    array_remove,
    concat_ws,
    get,
    lower,
    reverse,
    size,
    transform,
    upper,
    when,
)

from tieout.functions.text import column_function, stripped

BLANK_HEADER_LABEL = "col"


class HeaderAliases(NamedTuple):
    """A field's header aliases in priority order: case-insensitive first, then case-sensitive."""

    any_case: tuple[str, ...] = ()
    exact: tuple[str, ...] = ()


# Header names used for each field in exports from the source system and its users.
MASTER_ALIASES = {
    "so": HeaderAliases(
        ("SOrg#", "SOrg.", "VKORG", "SO", "Sales Org."), exact=("VKORD",)
    ),
    "customer": HeaderAliases(("Customer", "KUNNR")),
    "name": HeaderAliases(exact=("Name", "NAME1")),
    "tax_id": HeaderAliases(exact=("Tax Number 1", "STCD")),
    "cgrp": HeaderAliases(exact=("CGrp",)),
    "grp4": HeaderAliases(("Grp4", "Group4")),
    "search_term2": HeaderAliases(exact=("Search Term 2",)),
    "sdst": HeaderAliases(exact=("SDst",)),
    "a7": HeaderAliases(exact=("A7",)),
}
LINK_ALIASES = {
    "customer": HeaderAliases(
        ("KUNNR", "Customer", "Sold-to", "Sold-to party", "Sold to")
    ),
    "partner": HeaderAliases(
        ("KTONR", "KUNN2", "Partner", "Partner Number", "BP", "PY", "ZY")
    ),
}
EXCEPTION_ALIASES = {
    "so": HeaderAliases(("SO", "SOrg#", "SOrg.", "VKORG")),
    "customer": HeaderAliases(("Customer", "KUNNR")),
    "comment_om": HeaderAliases(("Comment OM", "Comment", "Комментарий")),
}


@column_function
def base_labels(header_cells: Column) -> Column:
    """Strip whitespace from each header and replace blank headers with `col`."""
    return transform(
        header_cells,
        lambda cell: when(stripped(cell) != "", stripped(cell)).otherwise(
            BLANK_HEADER_LABEL
        ),
    )


@column_function
def number_repeats(labels: Column) -> Column:
    """Disambiguate duplicate labels by appending `.1`, `.2` and so on after the first one."""

    def add_suffix(label: Column, index: Column) -> Column:
        prior_count = index - size(array_remove(F.slice(labels, 1, index), label))
        return when(prior_count == 0, label).otherwise(
            concat_ws(".", label, prior_count)
        )

    return transform(labels, add_suffix)


@column_function
def case_folded(labels: Column) -> Column:
    """Case-fold the labels. Uppercasing first also folds ligatures and the long s."""
    # Two passes, because Catalyst would simplify lower(upper(label)) to lower(label).
    return transform(transform(labels, upper), lower)


def last_column_position(labels_col: str, label: Column | str) -> Column:
    """Return the 1-based position of the last column named `label`, or null if there is none."""
    reverse_position = array_position(reverse(labels_col), label)
    return when(reverse_position > 0, size(labels_col) + 1 - reverse_position).cast(
        "int"
    )


def resolve_column_position(labels_col: str, aliases: Column) -> Column:
    """Return the column position for the first of `aliases` that matches, or null if none does."""
    return get(
        array_compact(
            transform(aliases, lambda alias: last_column_position(labels_col, alias))
        ),
        0,
    )
