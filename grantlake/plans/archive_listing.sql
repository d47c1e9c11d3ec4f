-- The non-empty archives, with usable paths and the delivery facts in their names.
WITH named AS (
    SELECT *, regexp_extract(
        path, '_([0-9]{6})_([a-z]+)_([0-9]{1,18})_([0-9]{1,18})[.]tgz$', ['week', 'kind', 'low', 'high']
    ) AS facts
    FROM archives
    WHERE ends_with(path, '.tgz') AND length > 0
)
SELECT path,
    regexp_replace(path, '^[a-z]+:', '') AS plain_path,
    regexp_replace(path, '^dbfs:', '/dbfs') AS local_path,
    length,
    modification_time,
    nullif(facts.week, '') AS delivery_week,
    nullif(facts.kind, '') AS delivery_kind,
    nullif(facts.low, '')::BIGINT AS first_record,
    nullif(facts.high, '')::BIGINT AS last_record
FROM named
