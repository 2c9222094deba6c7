"""Feature engineering for main-market listings: individual columns and the feature matrix."""
