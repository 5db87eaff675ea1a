SELECT * FROM catalog_items
