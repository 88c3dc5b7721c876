"""Preparation of text corpora for language-model training: search, deduplication, filtering,
scoring, tokenizing and packing, as Spark jobs over tables of documents."""
