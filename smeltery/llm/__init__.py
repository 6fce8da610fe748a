"""Operators that prepare a text corpus for training a language model.

Nothing else in the library depends on this package. Its operators share these conventions:

- Null text is treated as an empty string, and documents are always read in full.
- An operator that adds columns overwrites input columns with the same names and preserves the rest.
- Input must be deterministic, returning the same rows on every read, as stored tables do.
- A task holds a few megabytes of text in memory at a time, or a single document if that is larger.
"""
