"""Text corpus preparation for language models: deduplication, filtering, tokenisation, packing and search.

Document operators read `doc_id` (long) and `text`. Unless documented as returning their input rows, they ignore all
other columns, regardless of name. Empty input produces an empty result with the usual schema.
"""
