SELECT delivery_id, (row_number() OVER (PARTITION BY delivery_id ORDER BY contribution DESC, term))::INT AS place,
       top_category, term, contribution
FROM (
    SELECT delivery_id, top_category, term, value * weights[label_index + 1] AS contribution
    FROM ${_model_values} JOIN ${predict_labels} USING (delivery_id) JOIN categories ON category = top_category
)
WHERE contribution > 0
QUALIFY place <= 5
