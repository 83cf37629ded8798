SELECT business_id, full_address, categories FROM listings
