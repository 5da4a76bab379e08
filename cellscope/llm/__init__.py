"""Preparation of language-model training data: deduplication, decontamination,
filtering, token counts, chat formatting and mixing of document tables."""
