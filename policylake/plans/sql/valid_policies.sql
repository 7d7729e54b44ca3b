SELECT * EXCLUDE (failed_rules) FROM judged_policies WHERE failed_rules = ''
