-- uses: succession_candidates
SELECT * FROM succession_candidates pair
WHERE NOT EXISTS (
    SELECT 1 FROM succession_candidates rival
    WHERE (rival.pred_id = pair.pred_id OR rival.succ_id = pair.succ_id)
        AND (rival.distance_m, rival.gap_days, rival.pred_id, rival.succ_id)
            < (pair.distance_m, pair.gap_days, pair.pred_id, pair.succ_id)
)
