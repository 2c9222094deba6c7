"""Preprocessing, distributed training and persistence for the price models."""
