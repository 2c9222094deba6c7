"""Market comparison and price model training for the USD and INR markets."""
