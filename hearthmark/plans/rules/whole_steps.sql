-- An expression: the column steps rounded to a whole number, with near-halves to the even one.
CASE WHEN abs(steps - floor(steps) - 0.5) <= 1e-6 THEN 2 * round(steps / 2) ELSE round(steps) END
