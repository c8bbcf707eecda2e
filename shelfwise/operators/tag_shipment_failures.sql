-- uses: tagged_shipments
SELECT * FROM tagged_shipments
