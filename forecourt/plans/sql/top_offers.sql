SELECT * FROM ranked_offers
