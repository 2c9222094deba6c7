"""Main-market price models: training, model comparison, scoring and the end-to-end pipeline."""
