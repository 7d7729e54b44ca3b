SELECT u.user_name, c.* FROM user_access u JOIN book_claims c ON u.access_level = 'ALL'
UNION
SELECT p.user_name, c.* FROM policies_per_user p JOIN book_claims c
    ON c.policy_number = p.policy_number
