-- Sales per seller id that matches no cleaned seller.
SELECT seller_id,
       count(*) AS transactions,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS gmv,
       CAST(coalesce(sum(CASE WHEN status = 'COMPLETED' THEN total_amount END), 0) AS DECIMAL(22,2)) AS completed_gmv
FROM tx
WHERE seller_id IS NULL OR seller_id NOT IN (SELECT seller_id FROM sellers)
GROUP BY seller_id
