"""LLM training data preparation: filtering, deduplication, mixing, formatting and packing.

The operators take a DataFrame and the names of the columns to use, and read no other column, so
extra columns may have any name. Ids are integers. Intermediate tables are written to the shared
directory set by ``spark.checkpoint.dir``, so at most one step is recomputed after executor loss.

Nothing else in the library depends on this subpackage.
"""
