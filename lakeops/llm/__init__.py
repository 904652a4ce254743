"""Training corpus preprocessing: text extraction, deduplication, filtering and tokenization.

The rest of the library does not depend on this package.
"""
