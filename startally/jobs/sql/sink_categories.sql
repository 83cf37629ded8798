SELECT DISTINCT category AS line FROM businesses JOIN list_items USING (categories)
WHERE contains(full_address, 'Palo Alto')
