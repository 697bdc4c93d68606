"""Preparing text corpora for language-model training: archiving, extraction, filtering,
deduplication, decontamination, formatting and mixing, each as a Spark operator."""
