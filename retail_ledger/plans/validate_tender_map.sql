-- Tender ids repeated when case is ignored.
SELECT upper(tender_id) AS tender_key, CAST(count(*) AS BIGINT) AS n FROM tender_map GROUP BY 1 HAVING count(*) > 1
