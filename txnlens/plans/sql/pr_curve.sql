-- Precision-recall points per distinct score, per model version.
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
SELECT model_version, score AS threshold,
       CAST(tp AS DOUBLE) / (tp + fp) AS precision,
       CASE WHEN p_all > 0 THEN CAST(tp AS DOUBLE) / p_all END AS recall,
       CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp
FROM c ORDER BY model_version, score DESC
