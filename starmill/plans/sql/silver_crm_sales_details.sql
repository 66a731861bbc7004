SELECT * REPLACE (
    if(sls_order_dt BETWEEN 10000000 AND 99999999, try_strptime(sls_order_dt::VARCHAR, '%Y%m%d')::DATE, NULL)
        AS sls_order_dt,
    if(sls_ship_dt BETWEEN 10000000 AND 99999999, try_strptime(sls_ship_dt::VARCHAR, '%Y%m%d')::DATE, NULL)
        AS sls_ship_dt,
    if(sls_due_dt BETWEEN 10000000 AND 99999999, try_strptime(sls_due_dt::VARCHAR, '%Y%m%d')::DATE, NULL)
        AS sls_due_dt,
    if(
        sls_sales > 0 AND (sls_sales = sls_quantity * abs(sls_price::BIGINT)) IS NOT FALSE,
        sls_sales,
        sls_quantity * sls_price::BIGINT
    ) AS sls_sales,
    if(sls_price <> 0, abs(sls_price::BIGINT), sls_sales::BIGINT // nullif(sls_quantity, 0)) AS sls_price
)
FROM crm_sales_details
