"""Operators that turn a raw text corpus into training data: filter, deduplicate, redact, tokenise and archive.

Unless documented otherwise, each operator

- accepts any DataFrame with the specified text column, and processes each text without truncation;
- treats null text as an empty string, and invalid UTF-8 bytes as U+FFFD;
- returns one row per input row, including duplicates, so an empty input gives an empty result;
- passes all other columns through, overwriting any that share a name with one of its output columns.

Nothing else in the library depends on this package. See ``README.md`` in this directory for a usage guide.
"""
