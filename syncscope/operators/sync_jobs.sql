SELECT * FROM jobs WHERE lower(scope) = 'sync' AND lower(config_type) = 'sync'
