SELECT
    action, count(source) AS ids,
    coalesce(sum(len(target)), 0)::BIGINT AS rows_before,
    coalesce(sum(len(source)), 0)::BIGINT AS rows_after,
    coalesce(sum(target_amount), 0) AS amount_before,
    coalesce(sum(source_amount), 0) AS amount_after
FROM (SELECT unnest(['insert', 'replace', 'delete', 'keep']) AS action)
LEFT JOIN {{application_rows_per_id}} ON action = CASE
    WHEN len(target) = 0 THEN 'insert'
    WHEN len(source) = 0 THEN 'delete'
    WHEN source IS DISTINCT FROM target THEN 'replace'
    ELSE 'keep'
END
GROUP BY action
