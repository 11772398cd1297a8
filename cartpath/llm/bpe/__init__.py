"""Byte-level byte-pair encoding and decoding with a given vocabulary."""
