SELECT *, coalesce(trim(regexp_replace(lower(good), '[^a-z0-9]+', ' ', 'g')), '') AS good_norm FROM watch_rules
