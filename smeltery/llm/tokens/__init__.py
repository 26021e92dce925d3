"""Byte-level BPE: encoding, decoding, token counting and token id storage."""
