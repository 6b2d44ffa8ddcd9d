"""Text corpus preparation for language model training: extraction, filtering, deduplication, search and mixing.

All operators follow these conventions:

- A document is identified by its integer id and its text. Rows that match on both are duplicates and get the same
  result; rows that share only the id are different documents. Null ids sort last.
- Operators that score or classify documents preserve the input rows and columns and add one output column, named by
  ``into``. An input column with that name is overwritten, and no other column names can collide.
- Empty input produces an empty result with the usual schema.
"""

from reelmart.runtime.tasks import register_module_by_value

register_module_by_value(__name__)
