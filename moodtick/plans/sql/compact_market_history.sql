-- Market rows by symbol and UTC day, as the compacted table must hold them.
SELECT symbol, last_updated::DATE AS day, count(*) AS quotes, count(DISTINCT response_id) AS responses,
       min(last_updated) AS first_updated, max(last_updated) AS last_updated, avg(price) AS average_price
FROM ({load_listings}) AS m GROUP BY symbol, m.last_updated::DATE
