"""Detect PII in text: e-mail addresses, IP addresses, card numbers and phone numbers.

``patterns`` matches the standard formats exactly. ``tagger`` is a character-level bidirectional
LSTM with a CRF layer that also detects other formats; ``training`` fits it to labelled spans, and
``examples`` generates synthetic ones for unlabelled data. ``scan`` runs detection over a corpus.
"""
