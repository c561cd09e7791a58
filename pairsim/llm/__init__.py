"""Text corpus preprocessing for language-model training: filter, deduplicate, scrub, tokenize and pack.

Operators take a DataFrame with a `text` column. Null text is treated as empty, and invalid UTF-8 bytes as U+FFFD.
Texts are always processed in full, and an empty input produces an empty result.

Operators named `with_...` are row-wise. They preserve all rows, including duplicates, and all other columns,
including their nulls. An existing column with the same name as an output column is overwritten.
"""
