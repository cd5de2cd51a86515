"""PII detection using regex patterns, plus a semi-Markov CRF for entities they cannot identify.

`detector` is the entry point. `patterns` defines the regexes, `features` extracts candidate
segments and their features, `semi_crf` implements the model, and `examples` generates synthetic
training data for unlabelled corpora.
"""
