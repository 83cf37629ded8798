SELECT business_id, full_address FROM businesses WHERE contains(full_address, 'Palo Alto')
