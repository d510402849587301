-- Sales rows by line and transaction duty type.
SELECT duty_type, trans_type, CAST(count(*) AS BIGINT) AS n FROM store_sales GROUP BY 1, 2
