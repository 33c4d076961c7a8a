"""Text preprocessing for language model training: cleaning, deduplication, scoring and packing.

Nothing else in Hearsay imports this package. Its operators take `documents`, a DataFrame with an
integer `doc_id` column and a `text` column, and follow these conventions:

- Null text is treated as empty. A null `doc_id` is allowed and sorts last.
- A word is a sequence of characters other than the ASCII space, tab and line separators.
- Additional columns may have any name. Reports ignore them, and filters pass them through.
- Empty input produces an empty result with the usual schema.
"""
