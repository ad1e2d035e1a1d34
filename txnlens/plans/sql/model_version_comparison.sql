-- Model versions side by side: exact AUC, average precision and confusion counts at 0.3.
WITH cm AS (
    SELECT model_version,
           count(*) FILTER (WHERE score IS NOT NULL AND label <> 1 AND score < 0.3) AS tn,
           count(*) FILTER (WHERE score IS NOT NULL AND label <> 1 AND score >= 0.3) AS fp,
           count(*) FILTER (WHERE score IS NOT NULL AND label = 1 AND score < 0.3) AS fn,
           count(*) FILTER (WHERE score IS NOT NULL AND label = 1 AND score >= 0.3) AS tp,
           count(*) FILTER (WHERE score IS NULL) AS skipped
    FROM fraud_scores GROUP BY model_version
),
r AS (
    SELECT model_version, label,
           rank() OVER (PARTITION BY model_version ORDER BY score)
             + (count(*) OVER (PARTITION BY model_version, score) - 1) / 2.0 AS avg_rank
    FROM fraud_scores WHERE score IS NOT NULL
), auc AS (
    SELECT model_version,
           CASE WHEN count(*) FILTER (WHERE label = 1) > 0 AND count(*) FILTER (WHERE label <> 1) > 0
                THEN (CAST(sum(avg_rank) FILTER (WHERE label = 1) AS DOUBLE)
                      - count(*) FILTER (WHERE label = 1) * (count(*) FILTER (WHERE label = 1) + 1) / 2.0)
                     / (CAST(count(*) FILTER (WHERE label = 1) AS DOUBLE) * count(*) FILTER (WHERE label <> 1)) END AS roc_auc
    FROM r GROUP BY model_version
), s AS (
    SELECT model_version, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
    FROM fraud_scores WHERE score IS NOT NULL GROUP BY model_version, score
), c AS (
    SELECT *,
           sum(pos) OVER (PARTITION BY model_version ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
           sum(neg) OVER (PARTITION BY model_version ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp,
           sum(pos) OVER (PARTITION BY model_version) AS p_all,
           sum(neg) OVER (PARTITION BY model_version) AS n_all
    FROM s
),
ap AS (
    SELECT model_version, CASE WHEN max(p_all) > 0 THEN sum(CAST(pos AS DOUBLE) / p_all * tp / (tp + fp)) END AS average_precision
    FROM c GROUP BY model_version
)
SELECT cm.model_version, auc.roc_auc, ap.average_precision, cm.tp, cm.fp, cm.fn, cm.tn,
       CASE WHEN cm.tp + cm.fp > 0 THEN CAST(cm.tp AS DOUBLE) / (cm.tp + cm.fp) ELSE 0 END AS precision,
       CASE WHEN cm.tp + cm.fn > 0 THEN CAST(cm.tp AS DOUBLE) / (cm.tp + cm.fn) ELSE 0 END AS recall,
       CAST(row_number() OVER (ORDER BY auc.roc_auc DESC NULLS LAST, cm.model_version) AS INTEGER) AS rank_auc
FROM cm LEFT JOIN auc USING (model_version) LEFT JOIN ap USING (model_version)
ORDER BY rank_auc
