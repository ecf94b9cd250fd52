SELECT * FROM jobs WHERE COALESCE(updated_at, created_at) >= TIMESTAMPTZ '2024-02-28 18:00:00+00'
