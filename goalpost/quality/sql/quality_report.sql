-- Without the numbering and the free-text detail.
SELECT 'duplicates' AS category, * FROM {{quality_duplicates}}
UNION ALL SELECT 'nulls', * FROM {{quality_nulls}}
UNION ALL SELECT 'keys', * FROM {{quality_keys}}
UNION ALL SELECT 'consistency', * FROM {{quality_consistency}}
UNION ALL SELECT 'domains', * FROM {{quality_domains}}
UNION ALL SELECT 'invariants', * FROM {{quality_invariants}}
