"""Preparation of text corpora for language-model training: main-text
extraction, quality / toxicity / language scores, near-duplicate groups,
fingerprints, source mixing, tokenisation and nearest-neighbour search.

Each module holds one operator; :mod:`leadspark.llm.jobs` applies them to the
tables of a folder with production parameters.
"""
