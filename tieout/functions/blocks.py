"""Column expressions that classify accounts by order-block code."""

from pyspark.sql import Column
from pyspark.sql.functions import when

from tieout.functions.text import code, column_function
from tieout.rules import BILL_TO, BILL_TO_CODE, SHIP_TO


@column_function
def has_bill_to_code(block: Column) -> Column:
    """Check whether an order block equals the bill-to code, ignoring case and padding."""
    return code(block) == BILL_TO_CODE


@column_function
def account_type(first_block: Column) -> Column:
    """Classify an account as `Bill-to` or `Ship-to` based on its first order block."""
    return when(has_bill_to_code(first_block), BILL_TO).otherwise(SHIP_TO)
