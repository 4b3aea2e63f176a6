"""Preparation of text corpora for training language models: filtering, near-duplicate removal,
personal data, tokenizing, packing, and search. ``jobs`` holds the runnable jobs."""
