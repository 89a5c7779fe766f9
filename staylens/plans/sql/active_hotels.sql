SELECT global_id FROM hotels WHERE lower(status) = 'active'
