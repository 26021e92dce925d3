"""Detect benchmark questions in a corpus, including variants with other numbers, names or units."""
