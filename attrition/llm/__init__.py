"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its job over stored tables. `corpus_pipeline` at the top of the
repository chains five of them.
"""
