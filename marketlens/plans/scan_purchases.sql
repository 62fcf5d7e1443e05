-- Every stored purchase row with its declared columns.
SELECT merchant_id, city_id, state_id, category, purchase_date, purchase_amount, installments FROM purchases
