"""Preparation of text corpora for language-model training: filtering, near-duplicate
and substring removal, pseudonyms, tokenising, packing and chat formatting."""
