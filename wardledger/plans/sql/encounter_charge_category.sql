-- uses: charge_summary, category_names
SELECT counts.*, charge_category
FROM (SELECT encounter_key, sum(pb_count)::BIGINT AS pb_count, sum(hb_count)::BIGINT AS hb_count
      FROM charge_summary GROUP BY ALL) counts
JOIN category_names ON has_pb = (coalesce(pb_count, 0) > 0) AND has_hb = (coalesce(hb_count, 0) > 0)
