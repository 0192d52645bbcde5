"""Text corpus preprocessing for language model training.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Both are nullable, and duplicate IDs and
rows are allowed. Unless documented otherwise, an operator returns every input row with its output columns added.
Input columns pass through, except that an output column replaces an input column of the same name. An empty corpus
produces an empty result with the usual schema.

Nothing else in the library depends on this package.
"""
