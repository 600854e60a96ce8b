"""Machine learning models for ranking, preference embeddings and purchase probabilities."""
