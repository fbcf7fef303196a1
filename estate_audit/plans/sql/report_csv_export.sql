SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM database_details
