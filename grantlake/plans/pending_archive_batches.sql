-- The listed archives without a member in bronze, queued in batches of two.
WITH pending AS (
    SELECT path, size, row_number() OVER (ORDER BY path) AS position
    FROM mount_listing
    WHERE ends_with(name, '.tgz') AND size > 0 AND regexp_replace(path, '^dbfs:', '/dbfs') NOT IN (
        SELECT file_path FROM raw_data WHERE filename <> 'Error' OR xml_value IS DISTINCT FROM ''
    )
),
batched AS (SELECT *, (position + 1) // 2 AS batch_no FROM pending)
SELECT *, (sum(size) OVER (PARTITION BY batch_no))::BIGINT AS batch_bytes FROM batched
