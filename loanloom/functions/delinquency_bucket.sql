CASE
    WHEN days_past_due BETWEEN 1 AND 29 THEN '1-29 Days'
    WHEN days_past_due BETWEEN 30 AND 59 THEN '30-59 Days'
    WHEN days_past_due BETWEEN 60 AND 89 THEN '60-89 Days'
    WHEN days_past_due >= 90 THEN '90+ Days'
    ELSE 'Current'
END
