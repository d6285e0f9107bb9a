-- uses: snapshot_sources
SELECT month, state, store_id, category_445_sales, category_445_share, category_448_sales,
       category_448_share, national_445_total, national_448_total, last_updated
FROM snapshot_sources
WHERE valid_from <= TIMESTAMP '2023-01-01 00:00:00'
  AND (valid_to IS NULL OR TIMESTAMP '2023-01-01 00:00:00' < valid_to)
