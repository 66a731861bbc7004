-- uses: quality_suite_silver, quality_suite_gold
SELECT 'silver' AS layer, check_name, findings, status FROM quality_suite_silver
UNION ALL
SELECT 'gold', check_name, findings, status FROM quality_suite_gold
