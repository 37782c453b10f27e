"""Preparation of text corpora for language-model training: filtering,
deduplication, decontamination, packing and the file formats around them."""
