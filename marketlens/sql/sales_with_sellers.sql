-- Every transaction of a known seller, with the seller's profile.
SELECT t.*, s.seller_name, s.tier, s.province AS seller_province, s.rating
FROM tx t JOIN sellers s ON t.seller_id = s.seller_id
