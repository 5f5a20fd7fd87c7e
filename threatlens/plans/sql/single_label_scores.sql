WITH weighted AS (
    SELECT DISTINCT delivery_id, category, label_index, exp(logits[label_index + 1] - list_max(logits)) AS weight
    FROM model_logits, categories
    WHERE model_mode = 'zero-shot' AND len(logits) = 10 AND len([x FOR x IN logits IF isfinite(x)]) = 10
)
SELECT delivery_id, category, weight / sum(weight) OVER (PARTITION BY delivery_id) AS score,
       score >= 0.3 OR row_number() OVER (PARTITION BY delivery_id ORDER BY weight DESC, label_index) = 1 AS predicted
FROM weighted
