WITH rows AS (SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
gaps AS (SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > INTERVAL 30 MINUTE, true) AS fresh
         FROM rows),
numbered AS (SELECT *, sum(fresh::int) OVER (PARTITION BY user_id ORDER BY ts) AS session FROM gaps)
SELECT user_id, session::bigint AS session, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS events,
       count(*) FILTER (event_type = 'purchase') AS purchases
FROM numbered GROUP BY ALL
