"""Operators for preparing text corpora that language models are trained on.

Each module holds one operator: decontamination, quality and toxicity scores,
near-duplicate texts and embeddings, language prediction, source mixing, quality rules, token
counts, pseudonyms, sharding, dataset manifests and spelling variants.  ``queries`` applies them
to a folder of tables.
"""
