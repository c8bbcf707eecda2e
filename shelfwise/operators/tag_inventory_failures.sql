-- uses: tagged_inventory
SELECT * FROM tagged_inventory
