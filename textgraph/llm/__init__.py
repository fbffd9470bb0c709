"""Operators for preparing language-model training data.

Each module holds one operator: document quality, personal data, toxicity, near-duplicate
vectors, tokenising, packing, licence scans, near-duplicate texts, nearest neighbours and
URL filters. ``jobs`` applies them to whole tables; ``corpus_pipeline.py`` at the top of
the repository chains five of them.
"""
