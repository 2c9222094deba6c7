"""Text analysis of listing descriptions: text features, TF-IDF terms and LSA topics."""
