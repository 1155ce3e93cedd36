"""Prepare text corpora for training language models: filter, deduplicate, score, tokenize, pack.

The operators accept any DataFrame with an integer ``doc_id`` and a string ``text`` column. They
read no other columns, so additional columns may have any name. Null text is treated as empty.
"""
