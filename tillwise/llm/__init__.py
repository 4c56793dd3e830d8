"""Text preprocessing for language model training: filtering, scanning, deduplication and packing.

Operators take a DataFrame with `doc_id` and `text` columns. Unless documented otherwise:

- null text is treated as an empty string, and text is never truncated;
- `doc_id` may be null or duplicated, and rows with the same ID and text get the same result;
- ties are broken by `doc_id` in ascending order, nulls last;
- other columns are ignored or passed through unchanged, regardless of their names;
- empty input produces an empty result with the usual output schema.

Intermediate tables are written to the shared directory set by `spark.checkpoint.dir`, so losing an
executor only requires rerunning its in-flight tasks.
"""
