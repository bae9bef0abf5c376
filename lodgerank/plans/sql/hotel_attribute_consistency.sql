SELECT prop_id,
       list_sort(list(DISTINCT prop_starrating) FILTER (NOT is_test)) AS train_stars,
       list_sort(list(DISTINCT prop_starrating) FILTER (is_test)) AS test_stars,
       list_sort(list(DISTINCT prop_country_id) FILTER (NOT is_test)) AS train_countries,
       list_sort(list(DISTINCT prop_country_id) FILTER (is_test)) AS test_countries,
       train_stars = test_stars AS stars_agree,
       train_countries = test_countries AS countries_agree
FROM $both_logs GROUP BY prop_id HAVING count(DISTINCT is_test) = 2
