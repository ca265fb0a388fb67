-- The whole rows that are present only after a refresh, or only before it.
WITH had AS (SELECT * REPLACE (refresh_number + 1 AS refresh_number) FROM staged_events WHERE refresh_number < 2),
has AS (SELECT * FROM staged_events WHERE refresh_number > 0)
SELECT *, 1 AS change_sign FROM (SELECT * FROM has EXCEPT SELECT * FROM had)
UNION ALL
SELECT *, -1 FROM (SELECT * FROM had EXCEPT SELECT * FROM has)
