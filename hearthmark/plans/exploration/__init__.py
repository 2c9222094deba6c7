"""Exploratory analysis of main-market listings: distributions, correlations and segments."""
