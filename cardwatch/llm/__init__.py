"""Text corpus preparation for language-model training: filtering, deduplication and packing.

Nothing else in the library depends on this package. Operators take a DataFrame of documents with
`doc_id` and `text` and read no other columns unless documented, so extra columns may have any
name. Null text is treated as an empty string, and empty input produces an empty result.
"""
