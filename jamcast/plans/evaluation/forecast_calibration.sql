WITH rated AS (
    SELECT label, [exp(score - list_max(scores)) FOR score IN scores] AS odds,
           list_sum(odds[:4]) / list_sum(odds) AS probability
    FROM examples JOIN forecasts USING (target_id, anchor_ts)
)
SELECT least(floor(10 * probability), 9)::INTEGER AS bin, count(*) AS n_examples, avg(probability) AS mean_probability,
       count(*) FILTER (label <= 3) AS n_congested, avg((label <= 3)::INTEGER) AS observed_share
FROM rated GROUP BY ALL
