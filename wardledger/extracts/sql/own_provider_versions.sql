SELECT * FROM providers WHERE id_type = 'provider' OR provider_key < 0
