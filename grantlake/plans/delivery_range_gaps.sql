-- The runs of record numbers that no archive of a delivery covers, or that several do.
WITH named AS (
    SELECT unnest(regexp_extract(
        name, '_([0-9]{6})_([a-z]+)_([0-9]{1,18})_([0-9]{1,18})[.]tgz$', ['week', 'kind', 'low', 'high']
    ))
    FROM mount_listing
),
numbered AS (SELECT week, kind, nullif(low, '')::BIGINT AS low, nullif(high, '')::BIGINT AS high FROM named),
ranges AS (SELECT * FROM numbered WHERE low <= high),
cuts AS (SELECT week, kind, low AS cut FROM ranges UNION SELECT week, kind, high + 1 FROM ranges),
pieces AS (
    SELECT *, lead(cut) OVER (PARTITION BY week, kind ORDER BY cut) AS next_cut, (
        SELECT least(count(*), 2) FROM ranges
        WHERE ranges.week = cuts.week AND ranges.kind = cuts.kind AND cut BETWEEN low AND high
    ) AS cover
    FROM cuts
),
runs AS (
    SELECT *, next_cut - sum(next_cut - cut) OVER (PARTITION BY week, kind, cover ORDER BY cut) AS run
    FROM pieces
    WHERE next_cut IS NOT NULL AND cover <> 1
)
SELECT week AS delivery_week, kind AS delivery_kind, min(cut) AS from_record, max(next_cut) - 1 AS to_record,
    max(next_cut) - min(cut) AS n_records, IF(cover = 0, 'gap', 'overlap') AS issue
FROM runs
GROUP BY week, kind, cover, run
