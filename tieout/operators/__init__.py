"""The DataFrame transformations that make up the check.

Operators that accept `by` process multiple independent runs at once. `by` lists additional key
columns, such as `delivery_id`; rows with different values are never joined or aggregated together.

Keys are listed with the most selective column first, because Spark's sorter compares a prefix of
the first key before falling back to a full row comparison.
"""
