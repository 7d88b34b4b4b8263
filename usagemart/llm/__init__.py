"""Preparing text for training language models: filtering, de-duplication, mixing, encoding and packing.

Operators take a DataFrame of documents with at least ``doc_id`` and ``text``
(quality rules and mixing also read ``source``); other columns, whatever their
names, are left alone. A null text counts as empty. Words are runs of
characters other than the six ASCII white-space characters.
"""
