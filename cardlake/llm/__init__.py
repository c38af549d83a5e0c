"""Preparing text corpora for language-model training: scoring, deduplication, decontamination,
personal data, licences, web pages, chat transcripts and source mixing."""
