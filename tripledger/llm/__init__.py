"""Operators that turn raw text, web pages and conversations into training data for language models.

Nothing else in the library depends on this subpackage. Its operators follow these conventions:

* Null text is treated as an empty string, and invalid UTF-8 bytes are decoded as U+FFFD.
* Reports contain the id column and their own columns. Other input columns are not read, so names never collide.
* Filters return the input columns unchanged.
* An empty input produces an empty result with the usual schema.
* Intermediate tables are written under ``spark.checkpoint.dir``, so they survive executor loss.
"""
