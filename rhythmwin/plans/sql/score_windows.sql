-- Predicted class id: first position of the largest logit, null for no logits.
SELECT run_id, epoch, split, record, start_sample, label_id,
    CASE WHEN logits IS NULL OR len(logits) = 0 THEN NULL
         ELSE list_position(logits, list_max(logits)) - 1 END AS pred_id
FROM predictions
