SELECT row_id, model_name,
       CASE WHEN len(cells) = 41 AND len([c FOR c IN cells[1:40] IF isfinite(c)]) = 40
            THEN weights[1] + list_sum([weights[i + 1] * cells[i] FOR i IN range(1, 41)]) END AS score
FROM feature_rows, linear_models
WHERE family = 'wide'
