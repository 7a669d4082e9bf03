"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with ``doc_id`` and ``text`` columns. Unless an operator documents otherwise:

- each row is evaluated on its own full text, and null text is treated as empty;
- invalid UTF-8 bytes are treated as the replacement character U+FFFD;
- ids may be null or duplicated, and duplicate rows produce identical results;
- other columns are ignored regardless of name, and filters pass them through unchanged;
- empty input produces empty output.

Nothing else in the library imports this package.
"""
