WITH steps AS (SELECT DISTINCT user_id, ts, event_type FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
done AS (SELECT user_id, 1 AS reached, ts FROM steps WHERE event_type = 'view'
         UNION ALL
         SELECT v.user_id, 2, c.ts FROM steps v JOIN steps c ON c.user_id = v.user_id AND c.ts > v.ts
                AND c.ts <= v.ts + INTERVAL 24 HOUR
         WHERE v.event_type = 'view' AND c.event_type = 'click'
         UNION ALL
         SELECT v.user_id, 3, p.ts FROM steps v JOIN steps c ON c.user_id = v.user_id AND c.ts > v.ts
                JOIN steps p ON p.user_id = v.user_id AND p.ts > c.ts AND p.ts <= v.ts + INTERVAL 24 HOUR
         WHERE v.event_type = 'view' AND c.event_type = 'click' AND p.event_type = 'purchase')
SELECT user_id, max(reached)::int AS reached, arg_max(ts, (reached, -epoch_us(ts))) AS reached_at
FROM done GROUP BY user_id
