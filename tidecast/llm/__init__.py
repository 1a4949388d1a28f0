"""Operators that turn web pages and raw documents into training data for language models.

A *documents* table has an integer ``doc_id`` column and a ``text`` column. All operators follow these rules:

- Null text is treated as an empty string. Text is never truncated. Invalid UTF-8 is decoded as U+FFFD.
- Empty input produces an empty result with the usual schema.
- Operators that evaluate each text independently are column expressions: duplicate rows get identical results,
  other columns are unchanged, and streaming DataFrames are supported.
- Reports read only the columns they reference. Filters preserve all input columns, regardless of name.

:mod:`tidecast.llm.jobs` applies each operator to the standard tables.
"""
