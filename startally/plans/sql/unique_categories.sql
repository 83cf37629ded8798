SELECT DISTINCT category FROM businesses JOIN list_items USING (categories) WHERE contains(full_address, 'Palo Alto')
