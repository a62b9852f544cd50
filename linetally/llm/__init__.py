"""Operators for preparing language-model training data at scale.

One module per operator: source mixing, URL filters, token shards, repetition
rules, toxicity, personal data, repeated lines, near-duplicate texts, byte-pair
encoding, near-duplicate vectors, lexical search, main text of pages and token
alignment.  ``queries`` applies each of them to the
stored tables.  Nothing outside this package imports it.
"""
