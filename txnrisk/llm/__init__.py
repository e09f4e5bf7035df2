"""Training-corpus operators: cleaning, deduplication, search, formatting and tokenising of text."""
