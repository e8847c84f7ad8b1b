"""Prepare a text corpus for language-model training: filter, deduplicate, tokenize and pack.

Operators take a DataFrame with `doc_id` and `text` columns. Operators that add columns preserve
the existing ones, except that an output column replaces an input column with the same name.
Nothing else in the library depends on this package.
"""
