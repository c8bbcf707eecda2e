-- uses: curated_shipments
SELECT * FROM curated_shipments
