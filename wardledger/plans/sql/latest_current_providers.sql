SELECT * FROM providers WHERE is_current = 1
QUALIFY provider_key = max(provider_key) OVER (PARTITION BY durable_key)
