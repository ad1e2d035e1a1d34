-- ROC points per distinct score plus the origin, per model version.
WITH s AS (
    SELECT model_version, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
    FROM fraud_scores WHERE score IS NOT NULL GROUP BY model_version, score
), c AS (
    SELECT *,
           sum(pos) OVER (PARTITION BY model_version ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
           sum(neg) OVER (PARTITION BY model_version ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp,
           sum(pos) OVER (PARTITION BY model_version) AS p_all,
           sum(neg) OVER (PARTITION BY model_version) AS n_all
    FROM s
)
SELECT model_version, CAST(NULL AS DOUBLE) AS threshold, CAST(0 AS DOUBLE) AS fpr, CAST(0 AS DOUBLE) AS tpr FROM (SELECT DISTINCT model_version FROM s)
UNION ALL
SELECT model_version, score, CASE WHEN n_all > 0 THEN CAST(fp AS DOUBLE) / n_all END, CASE WHEN p_all > 0 THEN CAST(tp AS DOUBLE) / p_all END FROM c
