SELECT * FROM short_offers
