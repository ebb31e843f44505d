-- The known appointment statuses with their attended flag, group and sort label.
SELECT * FROM (VALUES
    ('Completed', 1, 1, '1 - Completed'),
    ('Arrived', 1, 1, '2 - Arrived'),
    ('Scheduled', NULL, 4, '3 - Scheduled'),
    ('Confirmed', NULL, 4, NULL),
    ('No Show', NULL, 3, '4 - No Show'),
    ('Left without seen', NULL, 2, '5 - Left without Seen')
) AS known (known_status, attended, known_group, known_label)
