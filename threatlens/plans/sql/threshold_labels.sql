WITH checked AS (
    SELECT DISTINCT *, model_mode = 'zero-shot' AS is_zero_shot,
           CASE WHEN model_mode NOT IN ('zero-shot', 'fine-tuned') THEN 'bad_mode'
                WHEN len(logits) = 10 AND len([x FOR x IN logits IF isfinite(x)]) = 10
                 AND (NOT is_zero_shot OR len(contra_logits) = 10 AND len([x FOR x IN contra_logits IF isfinite(x)]) = 10)
                THEN 'ok' ELSE 'bad_logits' END AS status
    FROM model_logits
), scored AS (
    SELECT *, 1 / (1 + exp(if(is_zero_shot, contra_logits[label_index + 1], 0) - logits[label_index + 1])) AS score
    FROM checked LEFT JOIN categories ON status = 'ok'
)
SELECT delivery_id, model_mode, status,
       coalesce(
           string_agg(category, ',' ORDER BY if(is_zero_shot, score, 0) DESC, label_index)
               FILTER (score >= if(is_zero_shot, 0.3, 0.5)),
           first(category ORDER BY score DESC, label_index)
       ) AS predicted_labels,
       first(category ORDER BY score DESC, label_index) AS top_category, max(score) AS confidence
FROM scored
GROUP BY ALL
