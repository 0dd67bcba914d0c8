"""Preparation of large text corpora for training language models.

Each module holds one operator over DataFrames: exact sequence packing,
benchmark decontamination, repeated passages, language identification,
near-duplicate joins, token counts, secret scans, quality rules, WARC archives
and sanitising of personal data. ``billrun.llm.queries`` applies each of them
to the tables of a folder.
"""
