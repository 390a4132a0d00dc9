"""Operators for preparing text corpora for language-model training: language
identification, duplicate and repeated-passage removal, benchmark
decontamination, quality rules, licence scans, page text extraction, chat
formatting, token counting and piece encoding.

Every operator takes DataFrames and returns DataFrames. ``jobs`` applies each
one to a folder of tables. Nothing outside this package imports it.
"""
