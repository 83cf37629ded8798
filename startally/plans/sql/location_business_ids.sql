SELECT business_id FROM stanford_ids
