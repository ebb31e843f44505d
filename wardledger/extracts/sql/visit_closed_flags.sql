SELECT visit_key, if(closed IS NULL, 'N/A', if(closed = 1, 'Y', 'N')) AS closed_yn FROM visits
