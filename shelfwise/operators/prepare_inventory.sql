-- uses: typed_inventory
SELECT *, CAST(year(event_date) AS INTEGER) AS year, CAST(month(event_date) AS INTEGER) AS month
FROM typed_inventory
