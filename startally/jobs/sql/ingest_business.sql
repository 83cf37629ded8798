SELECT business_id, full_address, categories FROM parsed_businesses
