"""Operators that turn a large text corpus into training data for language models.

Nothing else in the library depends on this package. Its operators follow these conventions:

- An output column replaces an input column of the same name. No other names collide.
- Texts are processed whole. Task memory is one Arrow batch plus a multiple of its longest text.
- Lineage is truncated only by writing tables to the shared directory, so jobs survive executor loss.
- Randomness comes from seeded hashes, so results are deterministic regardless of partitioning.
"""
