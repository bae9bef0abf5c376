SELECT is_test, srch_id, prop_id, comp_known_cnt, comp_better_cnt, comp_rate_sum, comp_best_discount,
       coalesce(comp_best_discount, 0) AS discount_or_zero
FROM $competitor_offers
