-- Each data line of a known feed, with its fields and the reason, if any, to reject it.
WITH feeds (feed, types) AS (
    VALUES
        ('crm_cust_info', ['bigint', 'string', 'string', 'string', 'string', 'string', 'date']),
        ('crm_prd_info', ['bigint', 'string', 'string', 'int', 'string', 'timestamp_ntz', 'timestamp_ntz']),
        ('crm_sales_details', ['string', 'string', 'bigint', 'int', 'int', 'int', 'int', 'int', 'int']),
        ('erp_cust_az12', ['string', 'date', 'string']),
        ('erp_loc_a101', ['string', 'string']),
        ('erp_px_cat_g1v2', ['string', 'string', 'string', 'string'])
), data_lines AS (
    SELECT *, string_split(regexp_replace(line_text, '\r\z', ''), ',') AS fields
    FROM source_csv_lines JOIN feeds USING (feed)
    WHERE line_no <> 1 AND regexp_replace(line_text, '\r\z', '') <> ''
), cells AS (
    SELECT file_name, line_no, unnest(fields) AS field, unnest(types) AS kind FROM data_lines
), unfit AS (
    SELECT DISTINCT file_name, line_no, true AS has_bad_value
    FROM cells
    WHERE field <> '' AND NOT CASE kind
        WHEN 'int' THEN regexp_full_match(field, '-?\d+') AND try_cast(field AS INTEGER) IS NOT NULL
        WHEN 'bigint' THEN regexp_full_match(field, '-?\d+') AND try_cast(field AS BIGINT) IS NOT NULL
        WHEN 'string' THEN true
        ELSE regexp_full_match(field, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
            AND (kind <> 'date' OR length(field) = 10)
            AND left(field, 4) <> '0000'
            AND try_cast(left(field, 10) AS DATE) IS NOT NULL
    END
)
SELECT
    file_name, line_no, feed, line_text, fields,
    CASE WHEN len(fields) <> len(types) THEN 'field_count' WHEN has_bad_value THEN 'bad_value' END AS reason
FROM data_lines LEFT JOIN unfit USING (file_name, line_no)
