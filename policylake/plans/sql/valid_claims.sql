SELECT * EXCLUDE (known_since, failed_rules) FROM judged_claims WHERE failed_rules = ''
