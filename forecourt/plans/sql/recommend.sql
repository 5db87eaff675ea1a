SELECT * FROM full_offers
