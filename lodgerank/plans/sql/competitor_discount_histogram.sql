SELECT bin_start, count(*) FILTER (booking_bool = 1) AS booked, count(*) FILTER (booking_bool = 0) AS not_booked
FROM range(-100, 100, 5) bins (bin_start)
LEFT JOIN (
    SELECT booking_bool, if(comp_best_discount = 100, 99, comp_best_discount) AS d
    FROM $competitor_offers WHERE comp_known_cnt > 0
) ON d >= bin_start AND d < bin_start + 5
GROUP BY bin_start
