SELECT listing_id, rule_rate, rule_price_cr FROM {{valued_listings}}
