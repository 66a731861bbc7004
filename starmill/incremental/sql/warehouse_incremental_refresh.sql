-- uses: merged_report_customers
SELECT * FROM merged_report_customers
