"""Models trained on baskets: completion, recommendation, embeddings, clustering, return prediction and compression."""
