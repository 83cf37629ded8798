SELECT business_id, category FROM businesses JOIN list_items USING (categories)
