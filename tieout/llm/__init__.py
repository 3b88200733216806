"""Text corpus preprocessing for language model training.

Nothing else in the library depends on this package. Its operators take a DataFrame of documents
with an integer `doc_id` and a `text`. Unless documented otherwise, they handle edge cases alike:

- null text is treated as empty, and each text is processed whole by a single task regardless of
  length, which needs tens of times the text's size in memory;
- every row is a separate document, even if it duplicates another row or has a null `doc_id`;
- where order matters, rows are sorted by ascending id with nulls last;
- other columns may have any name, and are ignored or passed through;
- empty input produces an empty result with the usual schema.
"""

import sys

from tieout.session import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])
