"""Domain constants for the partner check, and the rules that select which accounts are checked."""

from dataclasses import dataclass

# Partner roles in join order: bill-to party, payer, third partner.
ROLES = ("BP", "PY", "ZY")

# Extract kinds: the customer master, one link list per role, and the exception list.
MASTER_KIND = "Base"
EXTRACT_KINDS = (MASTER_KIND, *ROLES)
EXCEPTION_KIND = "Exception"

# An account is a bill-to if its first order block holds this code, and a ship-to otherwise.
BILL_TO_CODE = "M"
BILL_TO = "Bill-to"
SHIP_TO = "Ship-to"

# Customer attribute columns of a conformed master row.
MASTER_VALUES = (
    "so",
    "name",
    "tax_id",
    "cgrp",
    "grp4",
    "search_term2",
    "sdst",
    "a7",
    "block1",
    "block2",
)
MASTER_COLUMNS = ("so", "customer", *MASTER_VALUES[1:])


@dataclass(frozen=True)
class Rules:
    """Configurable rules for the partner check. The defaults match the regular run."""

    # Name substrings that identify sampling, dummy, internal and test accounts.
    excluded_name_parts: tuple[str, ...] = (
        "sampling",
        "сэмплинг",
        "самплинг",
        "семплинг",
        "dummy",
        "дамми",
        "внутреннее",
        "внп",
        "bf_",
        "test",
        "тест",
    )
    # Customer groups that are never checked.
    excluded_customer_groups: tuple[str, ...] = ("Z",)
    # Order-block codes that prevent an account from placing orders.
    blocking_codes: tuple[str, ...] = ("S", "PR")
    # Placeholder digit sequences entered when the real tax ID is unknown.
    fake_tax_id_parts: tuple[str, ...] = ("1111111111", "2222222222")
    # Whether a ship-to with a blank tax ID matches every bill-to with a blank tax ID.
    match_blank_tax_ids: bool = True


DEFAULT_RULES = Rules()
