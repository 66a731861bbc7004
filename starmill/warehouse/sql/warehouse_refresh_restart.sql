-- uses: delivered_report_customers
SELECT * FROM delivered_report_customers
