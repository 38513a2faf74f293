-- uses: enriched_sales
SELECT DISTINCT promotion_key, promotion_id, promotion_desc, promotion_type FROM enriched_sales
