-- uses: check_outcomes, merged_check_outcomes, delivered_dq_raw_due_date
SELECT 1 AS load_no, * FROM check_outcomes
UNION ALL
SELECT 2, * FROM merged_check_outcomes WHERE check_name != 'raw_due_date'
UNION ALL
SELECT 2, 'silver', 'raw_due_date', count(*), if(count(*) = 0, 'pass', 'fail') FROM delivered_dq_raw_due_date
