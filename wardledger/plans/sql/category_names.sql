-- The charge categories, by whether professional and hospital billing have charged.
SELECT * FROM (VALUES
    (true, true, '2 - Both HB and PB'),
    (false, true, '1 - HB Only'),
    (true, false, '1 - PB Only'),
    (false, false, '0 - Neither HB nor PB')
) AS names (has_pb, has_hb, charge_category)
