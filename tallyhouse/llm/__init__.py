"""Operators that turn a raw corpus into training data for language models.

Nothing else in the library imports this package. Unless an operator documents otherwise:

- null text is treated as an empty string, and text is never truncated;
- the output has one row per input row, including duplicate rows and rows with a null ID;
- an empty input produces an empty result with the usual schema;
- extra input columns are ignored, regardless of their names.
"""
