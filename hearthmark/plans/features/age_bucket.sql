-- An expression: the name of the age class of the column age_years.
CASE
    WHEN age_years = 0 THEN 'new'
    WHEN age_years BETWEEN 1 AND 3 THEN 'recent'
    WHEN age_years BETWEEN 4 AND 7 THEN 'established'
    WHEN age_years BETWEEN 8 AND 15 THEN 'mature'
    WHEN age_years BETWEEN 16 AND 100 THEN 'old'
    ELSE 'nan'
END
