-- Pairs of products that at least three buyers both bought.
WITH bought AS (
  SELECT DISTINCT buyer_id, product_id FROM tx
  WHERE status = 'COMPLETED' AND buyer_id IS NOT NULL AND product_id IS NOT NULL
), buyers AS (
  SELECT product_id, count(*) AS n FROM bought GROUP BY product_id
), pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS buyers_both
  FROM bought a JOIN bought b ON a.buyer_id = b.buyer_id AND a.product_id < b.product_id
  GROUP BY ALL HAVING count(*) >= 3
)
SELECT product_a, product_b, buyers_both, x.n AS buyers_a, y.n AS buyers_b,
       buyers_both::DOUBLE * (SELECT count(DISTINCT buyer_id) FROM bought) / (x.n::DOUBLE * y.n) AS lift
FROM pairs JOIN buyers x ON x.product_id = product_a JOIN buyers y ON y.product_id = product_b
