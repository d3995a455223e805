SELECT campaign_id, count(*) AS bridge_rows, count(DISTINCT subcategory_id) AS distinct_subcategories,
       count(*) - count(DISTINCT subcategory_id) AS repeated_pairs
FROM campaign_subcategories GROUP BY campaign_id
