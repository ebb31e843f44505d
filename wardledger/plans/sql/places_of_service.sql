SELECT place_key, place_id, name,
       name || if(place_key <= 0, '', ' [' || left(place_id, 24) || ']') AS place,
       place_type
FROM places
WHERE id_type = 'place' OR place_key <= 0
