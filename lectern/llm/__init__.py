"""Preparing text and vectors for training language models, as Spark jobs.

Quality rules, deduplication, language and toxicity models, scoring, mixing,
packing and token counts. Each module holds one operator, a function from
DataFrame to DataFrame; `jobs` applies them to the stored tables. Nothing
outside this package imports it.
"""
