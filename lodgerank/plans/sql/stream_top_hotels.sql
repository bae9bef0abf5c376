SELECT srch_id, rank_no, prop_id, score FROM $export_saved_ranking WHERE rank_no <= 5
