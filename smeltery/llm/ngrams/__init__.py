"""An n-gram language model for scoring documents, backed by a trie sharded across files."""
