-- All rows of both logs.
SELECT false AS is_test, 'train' AS log_name, * FROM train_impressions
UNION ALL BY NAME
SELECT true AS is_test, 'test' AS log_name, * FROM test_impressions
