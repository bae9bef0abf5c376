SELECT srch_id, impressions, clicks, bookings, dcg / (ideal_dcg + 1e-6) AS ndcg FROM $relevance_lists
