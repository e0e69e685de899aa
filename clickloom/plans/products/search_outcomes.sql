WITH actions AS (${session_actions}),
searches AS (SELECT DISTINCT session_id, ts, search_keyword AS keyword FROM actions WHERE search_keyword <> ''),
credits AS (
    SELECT s.session_id, s.ts, keyword, count(*) AS clicks
    FROM (SELECT DISTINCT session_id, ts, click_product_id FROM actions WHERE click_product_id <> -1) c
    ASOF JOIN (SELECT session_id, ts, max(keyword) AS keyword FROM searches GROUP BY ALL) s
        ON c.session_id = s.session_id AND c.ts > s.ts
    GROUP BY ALL
)
SELECT * FROM searches LEFT JOIN credits USING (session_id, ts, keyword)
