SELECT
    application_id, len(source) AS source_rows, len(target) AS target_rows,
    CASE
        WHEN len(target) = 0 THEN 'missing'
        WHEN len(source) = 0 THEN 'extra'
        WHEN list_sort(list_distinct(source)) IS NOT DISTINCT FROM list_sort(list_distinct(target))
            THEN 'repeat_count'
        ELSE 'changed'
    END AS finding,
    CASE WHEN finding = 'changed' THEN coalesce(array_to_string(list_filter(
        ['customer_id', 'application_date', 'product_type', 'loan_amount', 'application_status',
         'application_channel', 'marketing_cost', 'approval_date', 'disbursement_date'],
        lambda name, place:
            list_sort(list_distinct(list_transform(source, lambda cells: [cells[place]])))
            IS DISTINCT FROM
            list_sort(list_distinct(list_transform(target, lambda cells: [cells[place]])))
    ), ','), '') END AS changed_columns
FROM {{application_rows_per_id}}
WHERE source IS DISTINCT FROM target
