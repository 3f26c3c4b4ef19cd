-- Both segment tables stacked by name with a source tag.
SELECT *, 'train' AS source FROM segment_loans
UNION ALL BY NAME
SELECT *, 'test' AS source FROM segment_loans_test
