"""Operators that turn a large text corpus into training data for language models.

All operators follow the same conventions. They read only the columns named in their arguments, so
other columns may have any name and are dropped from the result. Null text is treated as an empty
string. Texts are never truncated. Empty input produces an empty result with the usual schema.
Intermediate tables are written under ``spark.checkpoint.dir``, so losing an executor only requires
retrying its running tasks.
"""
