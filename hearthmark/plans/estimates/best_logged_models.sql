-- The metrics of each market's model with the highest R².
SELECT * FROM {{estimate_error_metrics}} WHERE r2_rank = 1 AND r2 IS NOT NULL
