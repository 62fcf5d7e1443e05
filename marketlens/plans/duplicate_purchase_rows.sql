-- Seven-column combinations occurring two or more times, with their copies.
SELECT *, count(*) AS copies FROM purchases GROUP BY ALL HAVING count(*) >= 2
