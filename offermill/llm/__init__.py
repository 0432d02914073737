"""Operators that turn a text corpus into training data for language models.

Documents are rows with an integer `doc_id` and a string `text`. Unless documented otherwise:

- null text is treated as an empty string, and texts are never truncated;
- every input row produces one output row, including duplicates and rows with a null id;
- an empty input produces an empty result with the usual schema;
- other columns pass through unchanged, including nulls, except that an output column overwrites
  an input column of the same name.
"""

from offermill.session import register_pickle_by_value

register_pickle_by_value(__name__)
