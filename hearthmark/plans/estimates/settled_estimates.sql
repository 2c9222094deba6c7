-- The logged estimates that can be judged, each with its error e.
SELECT *, actual - estimate AS e FROM estimate_log WHERE actual > 0 AND estimate IS NOT NULL
