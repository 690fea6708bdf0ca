"""Operators that prepare a text corpus for training a language model.

Input documents have ``doc_id`` (an integer) and ``text`` columns. All operators treat null text as
an empty string and define a word as a run of characters other than ASCII whitespace.
"""
