"""Text preprocessing for language model training: extraction, filtering, deduplication, mixing and tokenization.

Operators take a DataFrame with a ``text`` column. Those that compare documents also require ``doc_id``.
Unless documented otherwise, null text is treated as empty, empty input produces empty output, an output
column overwrites any input column of the same name, and other columns do not affect the result.
"""
