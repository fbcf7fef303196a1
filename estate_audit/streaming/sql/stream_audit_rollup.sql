SELECT level, entity, option_key, symbol FROM audit_run WHERE level IN ('host', 'cluster')
