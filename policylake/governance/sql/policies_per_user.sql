SELECT u.user_name, p.*
FROM user_access u
JOIN sold_policies p
    ON u.access_level = 'ALL'
        OR (u.access_level = 'REGIONAL' AND list_contains(u.regions, p.agency_region))
