"""Row-level expressions for text cleaning, subword tokenization, token sequences, scoring and random numbers."""
