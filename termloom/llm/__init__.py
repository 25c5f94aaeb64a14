"""Training data preparation for language models: scoring, deduplication, mixing and packing.

Nothing else in the library imports this package. In addition to the core dependencies, it requires
`sentencepiece`, `tokenizers`, `xxhash` and `zstandard` on both the driver and the executors.
"""
