SELECT *,
       name || if(provider_key < 0 OR provider_id IN ('', '*Deleted'),
                  '', ' [' || provider_id || '] - ' || provider_type) AS provider
FROM providers
