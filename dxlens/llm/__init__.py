"""Preparation of language-model training data: filters, near-duplicate
search, source mixing, packing, scoring and archives, as Spark jobs."""
