"""Corpus deduplication: removal of duplicate lines and near-duplicate documents."""
