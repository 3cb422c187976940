-- The label of each status; a delivered order's depends on its punctuality.
SELECT unnest(statuses) AS status, punctual, label
FROM (VALUES (['delivered'], true, 'On Time'),
             (['delivered'], false, 'Late'),
             (['canceled', 'unavailable'], NULL, 'Cancelled'),
             (['created', 'approved', 'invoiced', 'processing', 'shipped'], NULL, 'In Progress')
     ) AS rules(statuses, punctual, label)
