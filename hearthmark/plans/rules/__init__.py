"""Rule-based pricing: the valuation rules and the what-if calculator."""
