"""Operators that turn a text corpus into training data for language models.

Documents are rows with a bigint `doc_id` and a string `text`. Unless documented otherwise:

* null text is treated as empty, and invalid UTF-8 bytes are decoded as U+FFFD;
* words are delimited by ASCII whitespace;
* text is processed in full, without truncation;
* empty input produces an empty result with the usual schema;
* operators that add columns preserve all rows, including duplicates, and all other columns, and
  overwrite input columns that share a name with an output column.

Nothing else in the library depends on this package.
"""
