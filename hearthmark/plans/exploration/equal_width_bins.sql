-- The histogram of each series in a relation measured(series, x, n_bins) without null x.
WITH ranges AS (
    SELECT
        series,
        n_bins,
        CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS low,
        CASE WHEN min(x) = max(x) THEN 1 ELSE max(x) - min(x) END / n_bins AS width,
        avg(x) AS mean_value,
        quantile_cont(x, 0.5) AS median_value
    FROM measured
    GROUP BY series, n_bins
),
counts AS (
    SELECT series, least(floor((x - low) / width + 1e-9), n_bins - 1) AS bin_no, count(*) AS n
    FROM measured JOIN ranges USING (series, n_bins)
    GROUP BY ALL
)
SELECT
    series,
    bins.bin_no::INTEGER AS bin_no,
    low + bins.bin_no * width AS bin_low,
    low + (bins.bin_no + 1) * width AS bin_high,
    coalesce(n, 0) AS n_rows,
    mean_value,
    median_value
FROM (SELECT *, unnest(range(n_bins)) AS bin_no FROM ranges) AS bins
LEFT JOIN counts USING (series, bin_no)
