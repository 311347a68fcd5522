SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM clean_classes
