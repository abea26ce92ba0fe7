"""Operators that prepare a text corpus for LLM training. The rest of the library does not depend on them.

Unless documented otherwise, an operator reads only the columns it names, so other input columns
cannot collide with its own; ignores rows with a null id; treats null text as an empty string; and
returns an empty result for empty input. Rows that share an id must be exact duplicates.
"""
